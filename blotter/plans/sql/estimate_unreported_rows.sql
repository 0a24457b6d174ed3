WITH r AS (SELECT date_trunc('week', OCCURRED_ON_DATE)::DATE AS w, date_trunc('week', received_at AT TIME ZONE 'UTC')::DATE AS a
           FROM (SELECT DISTINCT * FROM incident_updates)),
span AS (SELECT min(a) AS f, max(a) AS l, (max(a) - min(a)) // 7 AS weeks FROM r),
week AS (SELECT f + (7 * i)::INT AS w, weeks - i AS age FROM span, range(0, weeks + 1) AS t(i)),
c AS (SELECT week.w, age, d, count(r.w) AS n
      FROM week JOIN (SELECT i AS d FROM span, range(0, weeks + 1) AS t(i)) ON d <= age
      LEFT JOIN r ON r.w = week.w AND r.a <= week.w + (7 * d)::INT GROUP BY ALL),
g AS (SELECT b.d, CASE WHEN sum(a.n) = 0 THEN 1 ELSE sum(b.n) / sum(a.n) END AS growth
      FROM c b JOIN c a ON a.w = b.w AND a.d = b.d - 1 GROUP BY b.d),
e AS (SELECT c.w, c.n, c.n * coalesce((SELECT product(growth) FROM g WHERE g.d > c.age), 1) AS expected
      FROM c WHERE c.d = c.age)
SELECT w AS week_start, n AS received_rows, expected AS expected_rows, expected - n AS missing_rows FROM e
