-- Counts of all incident rows, received files included, by year, month, district and category.
WITH c AS (SELECT YEAR, MONTH, DISTRICT, OFFENSE_CODE_GROUP, INCIDENT_NUMBER, SHOOTING, Lat, Long FROM incidents
           UNION ALL
           SELECT YEAR, MONTH, DISTRICT, OFFENSE_CODE_GROUP, INCIDENT_NUMBER, SHOOTING, Lat, Long FROM incident_updates)
SELECT YEAR, MONTH, DISTRICT, OFFENSE_CODE_GROUP, count(*) AS "rows", count(INCIDENT_NUMBER) AS numbered_rows,
       count(*) FILTER (SHOOTING = 'Y') AS shootings,
       count(*) FILTER (111 * sqrt(pow(Lat - 42.33397849555639, 2) + pow(Long + 71.09079628933894, 2)) <= 111) AS near_rows
FROM c GROUP BY ALL
