WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
SELECT INCIDENT_NUMBER, OFFENSE_CODE, OFFENSE_CODE_GROUP, 'District Not Verifed' AS DISTRICT
FROM c WHERE DISTRICT IS NULL
