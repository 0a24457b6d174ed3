WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
SELECT REPORTING_AREA, count(*) AS "count" FROM c
WHERE SHOOTING = 'Y' AND REPORTING_AREA IS NOT NULL
GROUP BY REPORTING_AREA ORDER BY "count" DESC, REPORTING_AREA
