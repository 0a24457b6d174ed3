WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents),
daily AS (SELECT DISTRICT, CAST(OCCURRED_ON_DATE AS DATE) AS d, count(*) AS n
          FROM c WHERE DISTRICT IS NOT NULL GROUP BY 1, 2),
span AS (SELECT DISTRICT, min(d) AS first_d, max(d) AS last_d FROM daily GROUP BY 1),
cal AS (SELECT s.DISTRICT, s.first_d, CAST(g.generate_series AS DATE) AS d
        FROM span s, generate_series(s.first_d, s.last_d, INTERVAL 1 DAY) AS g),
filled AS (SELECT cal.DISTRICT, cal.first_d, cal.d, coalesce(daily.n, 0) AS n
           FROM cal LEFT JOIN daily ON cal.DISTRICT = daily.DISTRICT AND cal.d = daily.d),
scored AS (SELECT *, avg(n) OVER w AS baseline_mean, stddev_pop(n) OVER w AS baseline_sd
           FROM filled
           WINDOW w AS (PARTITION BY DISTRICT ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT DISTRICT, d AS incident_date, CAST(n AS BIGINT) AS "count", baseline_mean, baseline_sd
FROM scored
WHERE d - first_d >= 28 AND n > 0 AND n > baseline_mean + 3 * baseline_sd
