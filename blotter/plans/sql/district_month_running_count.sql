WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
SELECT DISTRICT, YEAR, MONTH, count(*) AS "count",
       CAST(sum(count(*)) OVER (PARTITION BY DISTRICT ORDER BY YEAR, MONTH) AS BIGINT) AS running_count
FROM c WHERE DISTRICT IS NOT NULL GROUP BY 1, 2, 3
