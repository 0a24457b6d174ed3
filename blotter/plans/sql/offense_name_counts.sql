WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents),
o AS (SELECT CODE, arg_min(NAME, SEQ) AS NAME FROM offense_codes GROUP BY CODE)
SELECT o.NAME, count(*) AS "rows", count(DISTINCT c.OFFENSE_CODE) AS codes
FROM c JOIN o ON c.OFFENSE_CODE = o.CODE GROUP BY 1
