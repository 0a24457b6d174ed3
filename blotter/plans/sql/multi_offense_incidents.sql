WITH d AS (SELECT DISTINCT * FROM incidents WHERE INCIDENT_NUMBER IS NOT NULL)
SELECT INCIDENT_NUMBER, count(*) AS offense_rows,
       list_sort(list_distinct(list(OFFENSE_CODE_GROUP))) AS groups,
       list_sort(list_distinct(list(OFFENSE_CODE))) AS codes,
       min(OCCURRED_ON_DATE) AS first_occurred
FROM d GROUP BY 1 HAVING count(*) >= 2
