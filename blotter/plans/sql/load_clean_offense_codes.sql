SELECT CODE, arg_min(NAME, SEQ) AS NAME FROM offense_codes GROUP BY CODE
