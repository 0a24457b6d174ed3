SELECT DISTRICT, count(*) AS "rows", min(OCCURRED_ON_DATE) AS first_seen, max(OCCURRED_ON_DATE) AS last_seen
FROM incidents
WHERE DISTRICT IS NOT NULL
  AND DISTRICT NOT IN (SELECT District_Code FROM police_districts WHERE District_Code IS NOT NULL)
GROUP BY 1
