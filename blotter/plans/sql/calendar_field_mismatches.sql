WITH t AS (SELECT count(*) AS total_rows,
                  count(*) FILTER (WHERE YEAR IS DISTINCT FROM year(OCCURRED_ON_DATE)) AS y,
                  count(*) FILTER (WHERE MONTH IS DISTINCT FROM month(OCCURRED_ON_DATE)) AS m,
                  count(*) FILTER (WHERE DAY_OF_WEEK IS DISTINCT FROM dayname(OCCURRED_ON_DATE)) AS w,
                  count(*) FILTER (WHERE HOUR IS DISTINCT FROM hour(OCCURRED_ON_DATE)) AS h
           FROM incidents)
SELECT 'YEAR' AS field, y AS mismatches, total_rows FROM t
UNION ALL SELECT 'MONTH', m, total_rows FROM t
UNION ALL SELECT 'DAY_OF_WEEK', w, total_rows FROM t
UNION ALL SELECT 'HOUR', h, total_rows FROM t
