SELECT 'INCIDENT_NUMBER' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE INCIDENT_NUMBER IS NULL) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(INCIDENT_NUMBER, '^[\s\x0B\x85\p{Z}]*$')) AS BIGINT) AS blank_count FROM incidents
UNION ALL
SELECT 'OFFENSE_CODE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE OFFENSE_CODE IS NULL) AS null_count,
       CAST(0 AS BIGINT) AS blank_count FROM incidents
UNION ALL
SELECT 'OFFENSE_CODE_GROUP' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE OFFENSE_CODE_GROUP IS NULL) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(OFFENSE_CODE_GROUP, '^[\s\x0B\x85\p{Z}]*$')) AS BIGINT) AS blank_count FROM incidents
UNION ALL
SELECT 'OFFENSE_DESCRIPTION' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE OFFENSE_DESCRIPTION IS NULL) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(OFFENSE_DESCRIPTION, '^[\s\x0B\x85\p{Z}]*$')) AS BIGINT) AS blank_count FROM incidents
UNION ALL
SELECT 'DISTRICT' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE DISTRICT IS NULL) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(DISTRICT, '^[\s\x0B\x85\p{Z}]*$')) AS BIGINT) AS blank_count FROM incidents
UNION ALL
SELECT 'REPORTING_AREA' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE REPORTING_AREA IS NULL) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(REPORTING_AREA, '^[\s\x0B\x85\p{Z}]*$')) AS BIGINT) AS blank_count FROM incidents
UNION ALL
SELECT 'SHOOTING' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE SHOOTING IS NULL) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(SHOOTING, '^[\s\x0B\x85\p{Z}]*$')) AS BIGINT) AS blank_count FROM incidents
UNION ALL
SELECT 'OCCURRED_ON_DATE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE OCCURRED_ON_DATE IS NULL) AS null_count,
       CAST(0 AS BIGINT) AS blank_count FROM incidents
UNION ALL
SELECT 'YEAR' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE YEAR IS NULL) AS null_count,
       CAST(0 AS BIGINT) AS blank_count FROM incidents
UNION ALL
SELECT 'MONTH' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE MONTH IS NULL) AS null_count,
       CAST(0 AS BIGINT) AS blank_count FROM incidents
UNION ALL
SELECT 'DAY_OF_WEEK' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE DAY_OF_WEEK IS NULL) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(DAY_OF_WEEK, '^[\s\x0B\x85\p{Z}]*$')) AS BIGINT) AS blank_count FROM incidents
UNION ALL
SELECT 'HOUR' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE HOUR IS NULL) AS null_count,
       CAST(0 AS BIGINT) AS blank_count FROM incidents
UNION ALL
SELECT 'UCR_PART' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE UCR_PART IS NULL) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(UCR_PART, '^[\s\x0B\x85\p{Z}]*$')) AS BIGINT) AS blank_count FROM incidents
UNION ALL
SELECT 'STREET' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE STREET IS NULL) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(STREET, '^[\s\x0B\x85\p{Z}]*$')) AS BIGINT) AS blank_count FROM incidents
UNION ALL
SELECT 'Lat' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE Lat IS NULL) AS null_count,
       CAST(0 AS BIGINT) AS blank_count FROM incidents
UNION ALL
SELECT 'Long' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE Long IS NULL) AS null_count,
       CAST(0 AS BIGINT) AS blank_count FROM incidents
UNION ALL
SELECT 'Location' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE Location IS NULL) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(Location, '^[\s\x0B\x85\p{Z}]*$')) AS BIGINT) AS blank_count FROM incidents
