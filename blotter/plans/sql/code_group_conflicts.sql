WITH s AS (SELECT OFFENSE_CODE, OFFENSE_CODE_GROUP, count(*) AS n FROM incidents
           WHERE OFFENSE_CODE IS NOT NULL AND OFFENSE_CODE_GROUP IS NOT NULL GROUP BY 1, 2)
SELECT OFFENSE_CODE, list_sort(list(OFFENSE_CODE_GROUP)) AS groups, CAST(sum(n) AS BIGINT) AS "rows"
FROM s GROUP BY 1 HAVING count(*) >= 2
