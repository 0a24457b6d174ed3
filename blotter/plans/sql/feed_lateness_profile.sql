WITH r AS (SELECT DISTINCT * FROM incident_updates),
l AS (SELECT batch_id,
             floor((epoch(received_at) - epoch(OCCURRED_ON_DATE::TIMESTAMP AT TIME ZONE 'UTC')) / 3600.0 / 24) AS days
      FROM r),
b AS (SELECT batch_id,
             CASE WHEN days >= 365 THEN 'over 365 days' WHEN days >= 30 THEN '30-365 days'
                  WHEN days >= 3 THEN '3-30 days' WHEN days >= 0 THEN '0-3 days' ELSE 'negative' END AS lateness
      FROM l)
SELECT batch_id, lateness, count(*) AS "rows", count(*) / sum(count(*)) OVER (PARTITION BY batch_id) AS share
FROM b GROUP BY 1, 2
