WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
SELECT OFFENSE_CODE_GROUP, HOUR, count(*) AS "count" FROM c GROUP BY 1, 2
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY OFFENSE_CODE_GROUP)
