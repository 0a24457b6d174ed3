WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
SELECT DISTRICT, OFFENSE_CODE_GROUP, count(*) AS "count",
       count(*) / sum(count(*)) OVER (PARTITION BY DISTRICT) AS share,
       CAST(rank() OVER (PARTITION BY DISTRICT ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM c WHERE DISTRICT IS NOT NULL GROUP BY 1, 2
