WITH r AS (SELECT *, coalesce(DISTRICT IN (SELECT District_Code FROM police_districts), false) AS known,
                  Lat IS NOT NULL AND Long IS NOT NULL AND NOT (Lat = -1.0 AND Long = -1.0) AS placed FROM incidents),
e AS (SELECT size, floor(Lat * size) AS y, floor(Long * size) AS x, DISTRICT AS d, count(*) AS n
      FROM r, (VALUES (1000), (100)) AS sizes(size) WHERE known AND placed GROUP BY ALL),
best AS (SELECT size, y, x, d, n, sum(n) OVER (PARTITION BY size, y, x) AS total FROM e
         QUALIFY row_number() OVER (PARTITION BY size, y, x ORDER BY n DESC, d) = 1)
SELECT INCIDENT_NUMBER, DISTRICT, Lat, Long,
       CASE WHEN s.n IS NOT NULL THEN s.d ELSE l.d END AS proposed,
       coalesce(s.total, l.total, 0)::BIGINT AS evidence_rows,
       coalesce(s.n / s.total, l.n / l.total) AS share
FROM r LEFT JOIN best s ON placed AND s.size = 1000 AND s.y = floor(Lat * 1000) AND s.x = floor(Long * 1000)
       LEFT JOIN best l ON placed AND l.size = 100 AND l.y = floor(Lat * 100) AND l.x = floor(Long * 100)
WHERE NOT known
