WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents),
o AS (SELECT CODE, arg_min(NAME, SEQ) AS NAME FROM offense_codes GROUP BY CODE)
SELECT CODE, NAME FROM o
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.OFFENSE_CODE = o.CODE)
