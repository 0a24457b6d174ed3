WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
SELECT DISTRICT, YEAR, count(INCIDENT_NUMBER) AS count_incidents,
       CAST(sum(count(INCIDENT_NUMBER)) OVER (PARTITION BY DISTRICT ORDER BY YEAR) AS BIGINT)
         AS rolling_count_incidents
FROM c WHERE DISTRICT IS NOT NULL GROUP BY DISTRICT, YEAR
