WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
SELECT DISTRICT, District_Name, OFFENSE_CODE_GROUP, count(*) AS "count"
FROM c LEFT JOIN police_districts ON DISTRICT = District_Code
WHERE DISTRICT IS NOT NULL
GROUP BY DISTRICT, District_Name, OFFENSE_CODE_GROUP
QUALIFY row_number() OVER (PARTITION BY DISTRICT
                           ORDER BY count(*) DESC, OFFENSE_CODE_GROUP ASC NULLS LAST) = 1
