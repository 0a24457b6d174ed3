SELECT *, count(*) AS copies FROM incidents GROUP BY ALL HAVING count(*) >= 2
