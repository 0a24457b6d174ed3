WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
SELECT DAY_OF_WEEK, HOUR, count(*) AS "count" FROM c GROUP BY DAY_OF_WEEK, HOUR
QUALIFY count(*) = max(count(*)) OVER (PARTITION BY DAY_OF_WEEK)
