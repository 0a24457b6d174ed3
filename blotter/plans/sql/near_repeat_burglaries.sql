WITH r AS (SELECT * FROM incidents WHERE OFFENSE_CODE_GROUP = 'Residential Burglary' AND INCIDENT_NUMBER IS NOT NULL
           AND Lat IS NOT NULL AND Long IS NOT NULL AND NOT (Lat = -1.0 AND Long = -1.0))
SELECT b.INCIDENT_NUMBER, count(DISTINCT a.INCIDENT_NUMBER) AS earlier_incidents, max(a.OCCURRED_ON_DATE) AS latest_earlier
FROM r a JOIN r b ON a.INCIDENT_NUMBER <> b.INCIDENT_NUMBER AND b.OCCURRED_ON_DATE > a.OCCURRED_ON_DATE
     AND b.OCCURRED_ON_DATE <= a.OCCURRED_ON_DATE + INTERVAL 672 HOUR
     AND 111 * sqrt(pow(a.Lat - b.Lat, 2) + pow(a.Long - b.Long, 2)) <= 0.4
GROUP BY 1
