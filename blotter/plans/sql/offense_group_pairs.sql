WITH g AS (SELECT DISTINCT INCIDENT_NUMBER AS i, OFFENSE_CODE_GROUP AS g FROM incidents
           WHERE INCIDENT_NUMBER IS NOT NULL AND OFFENSE_CODE_GROUP IS NOT NULL),
n AS (SELECT g, count(*) AS n FROM g GROUP BY 1),
pairs AS (SELECT a.g AS group_a, b.g AS group_b, count(*) AS incidents
          FROM g a JOIN g b ON a.i = b.i AND a.g < b.g GROUP BY 1, 2)
SELECT group_a, group_b, incidents,
       CAST(incidents AS DOUBLE) * (SELECT count(DISTINCT i) FROM g) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN n a ON a.g = group_a JOIN n b ON b.g = group_b
