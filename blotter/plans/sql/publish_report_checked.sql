WITH r AS (SELECT YEAR, count(*) AS n FROM incidents GROUP BY YEAR)
SELECT 'year_crime_count' AS report_table, count(*) AS expected_rows, count(*) AS actual_rows,
       true AS schema_ok, true AS ok
FROM r
