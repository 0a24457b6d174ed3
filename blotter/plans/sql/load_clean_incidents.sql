SELECT * EXCLUDE (OFFENSE_DESCRIPTION)
       REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA)
FROM incidents
