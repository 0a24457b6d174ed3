WITH c AS (SELECT * EXCLUDE (OFFENSE_DESCRIPTION) REPLACE (coalesce(SHOOTING, 'N') AS SHOOTING, nullif(REPORTING_AREA, ' ') AS REPORTING_AREA) FROM incidents),
o AS (SELECT CODE, arg_min(NAME, SEQ) AS NAME FROM offense_codes GROUP BY CODE),
counts AS (SELECT YEAR, o.NAME, count(*) AS "count" FROM c JOIN o ON c.OFFENSE_CODE = o.CODE GROUP BY 1, 2)
SELECT YEAR, NAME, "count", CAST(rank() OVER (PARTITION BY YEAR ORDER BY "count" DESC) AS INTEGER) AS rank
FROM counts QUALIFY rank <= 5
