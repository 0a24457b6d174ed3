WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
PIVOT (SELECT OFFENSE_CODE_GROUP, YEAR FROM c
       WHERE 111 * sqrt(pow(Lat - 42.33397849555639, 2) + pow(Long - -71.09079628933894, 2)) <= 111)
ON YEAR USING CAST(sum(1) AS BIGINT) GROUP BY OFFENSE_CODE_GROUP ORDER BY OFFENSE_CODE_GROUP
