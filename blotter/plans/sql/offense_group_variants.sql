WITH s AS (SELECT OFFENSE_CODE_GROUP AS raw, count(*) AS n FROM incidents
           WHERE OFFENSE_CODE_GROUP IS NOT NULL GROUP BY 1)
SELECT upper(regexp_replace(raw, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g')) AS normal_form,
       list_sort(list(raw)) AS variants, CAST(sum(n) AS BIGINT) AS "rows"
FROM s GROUP BY 1 HAVING count(*) >= 2
