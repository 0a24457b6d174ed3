PIVOT (SELECT DISTRICT, YEAR FROM incidents) ON YEAR USING CAST(sum(1) AS BIGINT)
GROUP BY DISTRICT ORDER BY DISTRICT
