WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
SELECT District_Name,
       list_sort(list_distinct(list(OFFENSE_CODE_GROUP))) AS CRIME_GROUP
FROM c LEFT JOIN police_districts ON DISTRICT = District_Code
WHERE YEAR = 2016 AND MONTH = 8 AND DISTRICT IS NOT NULL
GROUP BY District_Name ORDER BY District_Name
