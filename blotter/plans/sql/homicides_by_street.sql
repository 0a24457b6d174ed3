WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
SELECT STREET, count(*) AS "count" FROM c
WHERE OFFENSE_CODE_GROUP = 'Homicide' AND STREET IS NOT NULL
GROUP BY STREET ORDER BY "count" DESC, STREET
