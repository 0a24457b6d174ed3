WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
SELECT CAST(OCCURRED_ON_DATE AS DATE) AS incident_date, count(*) AS "rows",
       count(DISTINCT INCIDENT_NUMBER) AS incidents,
       CAST(count(*) FILTER (WHERE SHOOTING = 'Y') AS BIGINT) AS shootings
FROM c GROUP BY 1
