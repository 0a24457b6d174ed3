WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents),
o AS (SELECT CODE, arg_min(NAME, SEQ) AS NAME FROM offense_codes GROUP BY CODE)
SELECT c.OCCURRED_ON_DATE, o.NAME AS "Name"
FROM c JOIN o ON c.OFFENSE_CODE = o.CODE
WHERE o.NAME = 'VANDALISM' AND c.YEAR = 2017
