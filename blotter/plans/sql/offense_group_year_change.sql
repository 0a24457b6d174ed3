WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents),
counts AS (SELECT OFFENSE_CODE_GROUP AS g, YEAR, count(*) AS n FROM c GROUP BY 1, 2)
SELECT a.g AS OFFENSE_CODE_GROUP, a.YEAR, a.n AS "count", b.n AS prev_count, a.n - b.n AS change
FROM counts a LEFT JOIN counts b ON a.g IS NOT DISTINCT FROM b.g AND b.YEAR = a.YEAR - 1
