WITH b AS (SELECT INCIDENT_NUMBER, count(*) AS base_rows,
                  list_distinct(list(OFFENSE_CODE_GROUP)) AS bg
           FROM incidents WHERE INCIDENT_NUMBER IS NOT NULL GROUP BY 1),
u AS (SELECT INCIDENT_NUMBER, count(*) AS update_rows, min(batch_id) AS first_batch_id,
             list_distinct(list(OFFENSE_CODE_GROUP)) AS ug
      FROM (SELECT DISTINCT * FROM incident_updates WHERE INCIDENT_NUMBER IS NOT NULL) GROUP BY 1)
SELECT b.INCIDENT_NUMBER, base_rows, update_rows, first_batch_id,
       list_sort(list_filter(ug, lambda x: NOT list_contains(bg, x))) AS new_groups
FROM b JOIN u ON b.INCIDENT_NUMBER = u.INCIDENT_NUMBER
