WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
SELECT YEAR, count(*) AS "count" FROM c WHERE OFFENSE_CODE_GROUP = 'Auto Theft' GROUP BY YEAR ORDER BY YEAR
