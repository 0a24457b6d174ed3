WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
SELECT count(*) AS "count" FROM c WHERE OFFENSE_CODE_GROUP = 'Verbal Disputes' AND YEAR = 2018
