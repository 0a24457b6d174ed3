WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
SELECT DISTRICT, YEAR, count(*) AS "rows", count(DISTINCT INCIDENT_NUMBER) AS incidents
FROM c WHERE DISTRICT IS NOT NULL GROUP BY 1, 2
