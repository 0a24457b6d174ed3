WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents),
daily AS (SELECT DISTRICT, CAST(OCCURRED_ON_DATE AS DATE) AS incident_date, count(*) AS "count"
          FROM c WHERE DISTRICT IS NOT NULL GROUP BY 1, 2)
SELECT a.DISTRICT, a.incident_date, a."count",
       CAST((SELECT sum(b."count") FROM daily b
             WHERE b.DISTRICT = a.DISTRICT
               AND b.incident_date BETWEEN a.incident_date - 6 AND a.incident_date) AS BIGINT) AS rolling_7d
FROM daily a
