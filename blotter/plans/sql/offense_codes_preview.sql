WITH o AS (SELECT CODE, arg_min(NAME, SEQ) AS NAME FROM offense_codes GROUP BY CODE)
SELECT CODE, NAME FROM o ORDER BY CODE LIMIT 5
