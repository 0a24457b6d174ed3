WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
SELECT UCR_PART, YEAR, count(*) AS "rows", CAST(count(*) FILTER (WHERE SHOOTING = 'Y') AS BIGINT) AS shootings
FROM c GROUP BY 1, 2
