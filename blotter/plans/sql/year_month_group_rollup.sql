SELECT CAST(3 - bit_count(grouping(YEAR, MONTH, OFFENSE_CODE_GROUP)) AS INTEGER) AS level,
       YEAR, MONTH, OFFENSE_CODE_GROUP, count(*) AS "count"
FROM incidents GROUP BY ROLLUP (YEAR, MONTH, OFFENSE_CODE_GROUP)
