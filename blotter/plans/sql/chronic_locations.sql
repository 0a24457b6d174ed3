WITH d AS (SELECT Lat, Long, CAST(OCCURRED_ON_DATE AS DATE) AS d, count(*) AS n
           FROM incidents
           WHERE Lat IS NOT NULL AND Long IS NOT NULL AND NOT (Lat = -1.0 AND Long = -1.0)
           GROUP BY 1, 2, 3)
SELECT Lat, Long, count(*) AS days, CAST(sum(n) AS BIGINT) AS "rows", min(d) AS first_date, max(d) AS last_date
FROM d GROUP BY 1, 2 HAVING count(*) >= 5
