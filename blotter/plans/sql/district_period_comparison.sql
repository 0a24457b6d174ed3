WITH t AS (SELECT CAST(max(OCCURRED_ON_DATE) AS DATE) AS as_of FROM incidents),
r AS (SELECT DISTRICT, OFFENSE_CODE_GROUP, CAST(OCCURRED_ON_DATE AS DATE) AS d, as_of,
             CAST(as_of - INTERVAL 1 YEAR AS DATE) AS year_ago
      FROM incidents, t WHERE DISTRICT IS NOT NULL),
c AS (SELECT DISTRICT, OFFENSE_CODE_GROUP,
             count(*) FILTER (d BETWEEN as_of - 27 AND as_of) AS last_28d,
             count(*) FILTER (d BETWEEN as_of - 55 AND as_of - 28) AS prev_28d,
             count(*) FILTER (d BETWEEN date_trunc('year', as_of) AND as_of) AS ytd,
             count(*) FILTER (d BETWEEN date_trunc('year', year_ago) AND year_ago) AS prev_ytd
      FROM r GROUP BY 1, 2)
SELECT DISTRICT, OFFENSE_CODE_GROUP, last_28d, prev_28d, (last_28d - prev_28d) / nullif(prev_28d, 0) AS change_28d,
       ytd, prev_ytd, (ytd - prev_ytd) / nullif(prev_ytd, 0) AS change_ytd
FROM c WHERE last_28d + prev_28d + ytd + prev_ytd > 0
