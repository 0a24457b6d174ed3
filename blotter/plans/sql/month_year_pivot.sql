WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
PIVOT (SELECT MONTH, YEAR FROM c) ON YEAR USING CAST(sum(1) AS BIGINT) GROUP BY MONTH ORDER BY MONTH
