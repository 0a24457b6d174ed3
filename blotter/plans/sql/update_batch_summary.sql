WITH d AS (SELECT *, count(*) AS copies FROM incident_updates GROUP BY ALL)
SELECT batch_id, min(received_at) AS received_at, CAST(sum(copies) AS BIGINT) AS "rows",
       count(*) AS distinct_rows, count(DISTINCT INCIDENT_NUMBER) AS incidents,
       min(OCCURRED_ON_DATE) AS min_occurred, max(OCCURRED_ON_DATE) AS max_occurred,
       count(*) FILTER (WHERE OCCURRED_ON_DATE < (received_at AT TIME ZONE 'UTC') - INTERVAL 720 HOUR) AS late_rows
FROM d GROUP BY 1
