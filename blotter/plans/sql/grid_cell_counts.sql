WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
SELECT CAST(floor(Lat * 100) AS INTEGER) AS cell_lat, CAST(floor(Long * 100) AS INTEGER) AS cell_long,
       count(*) AS "rows", CAST(count(*) FILTER (WHERE SHOOTING = 'Y') AS BIGINT) AS shootings
FROM c WHERE Lat IS NOT NULL AND Long IS NOT NULL AND NOT (Lat = -1.0 AND Long = -1.0)
GROUP BY 1, 2
