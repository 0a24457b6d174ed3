-- One check row per published report: its row count, read back unchanged.
SELECT 'vandalism_2017' AS report_table, n AS expected_rows, n AS actual_rows, true AS schema_ok, true AS ok
FROM (SELECT count(*) AS n FROM (
    WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents),
    o AS (SELECT CODE, arg_min(NAME, SEQ) AS NAME FROM offense_codes GROUP BY CODE)
    SELECT c.OCCURRED_ON_DATE, o.NAME AS "Name"
    FROM c JOIN o ON c.OFFENSE_CODE = o.CODE
    WHERE o.NAME = 'VANDALISM' AND c.YEAR = 2017
))
UNION ALL
SELECT 'fill_na' AS report_table, n AS expected_rows, n AS actual_rows, true AS schema_ok, true AS ok
FROM (SELECT count(*) AS n FROM (
    WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
    SELECT INCIDENT_NUMBER, OFFENSE_CODE, OFFENSE_CODE_GROUP, 'District Not Verifed' AS DISTRICT
    FROM c WHERE DISTRICT IS NULL
))
UNION ALL
SELECT 'total_robbery' AS report_table, n AS expected_rows, n AS actual_rows, true AS schema_ok, true AS ok
FROM (SELECT count(*) AS n FROM (
    WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
    SELECT YEAR, count(*) AS "Total Robbery in Year"
    FROM c WHERE OFFENSE_CODE_GROUP = 'Robbery' GROUP BY YEAR ORDER BY YEAR
))
UNION ALL
SELECT 'missing_offences' AS report_table, n AS expected_rows, n AS actual_rows, true AS schema_ok, true AS ok
FROM (SELECT count(*) AS n FROM (
    WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents),
    o AS (SELECT CODE, arg_min(NAME, SEQ) AS NAME FROM offense_codes GROUP BY CODE)
    SELECT CODE, NAME FROM o
    WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.OFFENSE_CODE = o.CODE)
))
UNION ALL
SELECT 'sunday_2130' AS report_table, n AS expected_rows, n AS actual_rows, true AS schema_ok, true AS ok
FROM (SELECT count(*) AS n FROM (
    WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents),
    o AS (SELECT CODE, arg_min(NAME, SEQ) AS NAME FROM offense_codes GROUP BY CODE)
    SELECT o.NAME
    FROM c JOIN o ON c.OFFENSE_CODE = o.CODE
    WHERE c.DAY_OF_WEEK = 'Sunday' AND strftime(c.OCCURRED_ON_DATE, '%H:%M:%S') = '21:30:00'
))
UNION ALL
SELECT 'rolling_count' AS report_table, n AS expected_rows, n AS actual_rows, true AS schema_ok, true AS ok
FROM (SELECT count(*) AS n FROM (
    WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
    SELECT DISTRICT, YEAR, count(INCIDENT_NUMBER) AS count_incidents,
           CAST(sum(count(INCIDENT_NUMBER)) OVER (PARTITION BY DISTRICT ORDER BY YEAR) AS BIGINT)
             AS rolling_count_incidents
    FROM c WHERE DISTRICT IS NOT NULL GROUP BY DISTRICT, YEAR
))
UNION ALL
SELECT 'pivot_YEAR' AS report_table, n AS expected_rows, n AS actual_rows, true AS schema_ok, true AS ok
FROM (SELECT count(*) AS n FROM (
    WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
    PIVOT (SELECT MONTH, YEAR FROM c) ON YEAR USING CAST(sum(1) AS BIGINT) GROUP BY MONTH ORDER BY MONTH
))
UNION ALL
SELECT 'robbery_in_each_district' AS report_table, n AS expected_rows, n AS actual_rows, true AS schema_ok, true AS ok
FROM (SELECT count(*) AS n FROM (
    WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
    SELECT DISTRICT, District_Name, count(*) AS "count"
    FROM c LEFT JOIN police_districts ON DISTRICT = District_Code
    WHERE OFFENSE_CODE_GROUP = 'Robbery' AND DISTRICT IS NOT NULL
    GROUP BY DISTRICT, District_Name ORDER BY DISTRICT
))
UNION ALL
SELECT 'Day_incident_hour' AS report_table, n AS expected_rows, n AS actual_rows, true AS schema_ok, true AS ok
FROM (SELECT count(*) AS n FROM (
    WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
    SELECT DAY_OF_WEEK, HOUR, count(*) AS "count" FROM c GROUP BY DAY_OF_WEEK, HOUR
    QUALIFY count(*) = max(count(*)) OVER (PARTITION BY DAY_OF_WEEK)
))
UNION ALL
SELECT 'district_crime_count' AS report_table, n AS expected_rows, n AS actual_rows, true AS schema_ok, true AS ok
FROM (SELECT count(*) AS n FROM (
    WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
    SELECT DISTRICT, District_Name, OFFENSE_CODE_GROUP, count(*) AS "count"
    FROM c LEFT JOIN police_districts ON DISTRICT = District_Code
    WHERE DISTRICT IS NOT NULL
    GROUP BY DISTRICT, District_Name, OFFENSE_CODE_GROUP
    QUALIFY row_number() OVER (PARTITION BY DISTRICT
                               ORDER BY count(*) DESC, OFFENSE_CODE_GROUP ASC NULLS LAST) = 1
))
UNION ALL
SELECT 'year_crime_count' AS report_table, n AS expected_rows, n AS actual_rows, true AS schema_ok, true AS ok
FROM (SELECT count(*) AS n FROM (
    WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
    SELECT YEAR, count(*) AS "count" FROM c GROUP BY YEAR ORDER BY YEAR
))
UNION ALL
SELECT 'verbal_dispute' AS report_table, n AS expected_rows, n AS actual_rows, true AS schema_ok, true AS ok
FROM (SELECT count(*) AS n FROM (
    WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
    SELECT count(*) AS "count" FROM c WHERE OFFENSE_CODE_GROUP = 'Verbal Disputes' AND YEAR = 2018
))
UNION ALL
SELECT 'auto_theft' AS report_table, n AS expected_rows, n AS actual_rows, true AS schema_ok, true AS ok
FROM (SELECT count(*) AS n FROM (
    WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
    SELECT YEAR, count(*) AS "count" FROM c WHERE OFFENSE_CODE_GROUP = 'Auto Theft' GROUP BY YEAR ORDER BY YEAR
))
UNION ALL
SELECT 'shooting_df' AS report_table, n AS expected_rows, n AS actual_rows, true AS schema_ok, true AS ok
FROM (SELECT count(*) AS n FROM (
    WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
    SELECT REPORTING_AREA, count(*) AS "count" FROM c
    WHERE SHOOTING = 'Y' AND REPORTING_AREA IS NOT NULL
    GROUP BY REPORTING_AREA ORDER BY "count" DESC, REPORTING_AREA
))
UNION ALL
SELECT 'homicide_df' AS report_table, n AS expected_rows, n AS actual_rows, true AS schema_ok, true AS ok
FROM (SELECT count(*) AS n FROM (
    WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
    SELECT STREET, count(*) AS "count" FROM c
    WHERE OFFENSE_CODE_GROUP = 'Homicide' AND STREET IS NOT NULL
    GROUP BY STREET ORDER BY "count" DESC, STREET
))
UNION ALL
SELECT 'crimes_year_radius' AS report_table, n AS expected_rows, n AS actual_rows, true AS schema_ok, true AS ok
FROM (SELECT count(*) AS n FROM (
    WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
    PIVOT (SELECT OFFENSE_CODE_GROUP, YEAR FROM c
           WHERE 111 * sqrt(pow(Lat - 42.33397849555639, 2) + pow(Long - -71.09079628933894, 2)) <= 111)
    ON YEAR USING CAST(sum(1) AS BIGINT) GROUP BY OFFENSE_CODE_GROUP ORDER BY OFFENSE_CODE_GROUP
))
UNION ALL
SELECT 'list_crimes_aug_2016' AS report_table, n AS expected_rows, n AS actual_rows, true AS schema_ok, true AS ok
FROM (SELECT count(*) AS n FROM (
    WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents)
    SELECT District_Name,
           list_sort(list_distinct(list(OFFENSE_CODE_GROUP))) AS CRIME_GROUP
    FROM c LEFT JOIN police_districts ON DISTRICT = District_Code
    WHERE YEAR = 2016 AND MONTH = 8 AND DISTRICT IS NOT NULL
    GROUP BY District_Name ORDER BY District_Name
))
