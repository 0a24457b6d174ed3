SELECT OFFENSE_CODE, count(*) AS "rows", min(OCCURRED_ON_DATE) AS first_seen, max(OCCURRED_ON_DATE) AS last_seen
FROM incidents
WHERE OFFENSE_CODE IS NOT NULL AND OFFENSE_CODE NOT IN (SELECT CODE FROM offense_codes WHERE CODE IS NOT NULL)
GROUP BY 1
