WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
SELECT YEAR, count(*) AS "Total Robbery in Year"
FROM c WHERE OFFENSE_CODE_GROUP = 'Robbery' GROUP BY YEAR ORDER BY YEAR
