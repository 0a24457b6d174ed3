WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
SELECT DISTRICT, District_Name, count(*) AS "count"
FROM c LEFT JOIN police_districts ON DISTRICT = District_Code
WHERE OFFENSE_CODE_GROUP = 'Robbery' AND DISTRICT IS NOT NULL
GROUP BY DISTRICT, District_Name ORDER BY DISTRICT
