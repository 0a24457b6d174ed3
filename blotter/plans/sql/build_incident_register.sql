WITH r AS (SELECT * FROM incidents WHERE INCIDENT_NUMBER IS NOT NULL
           UNION SELECT * EXCLUDE (batch_id, received_at) FROM incident_updates WHERE INCIDENT_NUMBER IS NOT NULL),
main AS (SELECT INCIDENT_NUMBER, OFFENSE_CODE AS main_code, OFFENSE_CODE_GROUP AS main_group FROM r
         QUALIFY row_number() OVER (PARTITION BY INCIDENT_NUMBER ORDER BY
           CASE UCR_PART WHEN 'Part One' THEN 1 WHEN 'Part Two' THEN 2 WHEN 'Part Three' THEN 3 ELSE 4 END,
           OCCURRED_ON_DATE, OFFENSE_CODE NULLS LAST, OFFENSE_CODE_GROUP NULLS LAST) = 1),
most AS (SELECT INCIDENT_NUMBER, DISTRICT FROM r WHERE DISTRICT IS NOT NULL GROUP BY 1, 2
         QUALIFY row_number() OVER (PARTITION BY INCIDENT_NUMBER ORDER BY count(*) DESC, DISTRICT) = 1)
SELECT r.INCIDENT_NUMBER, count(*) AS offense_rows, min(OCCURRED_ON_DATE) AS first_occurred,
       count(*) FILTER (SHOOTING = 'Y') > 0 AS shooting, any_value(most.DISTRICT) AS DISTRICT,
       any_value(main_code) AS main_code, any_value(main_group) AS main_group
FROM r JOIN main USING (INCIDENT_NUMBER) LEFT JOIN most ON most.INCIDENT_NUMBER = r.INCIDENT_NUMBER
GROUP BY r.INCIDENT_NUMBER
