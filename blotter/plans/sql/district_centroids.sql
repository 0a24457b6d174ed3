SELECT DISTRICT, count(*) AS rows_used, avg(Lat) AS mean_lat, avg(Long) AS mean_long
FROM incidents
WHERE DISTRICT IS NOT NULL AND Lat IS NOT NULL AND Long IS NOT NULL AND NOT (Lat = -1.0 AND Long = -1.0)
GROUP BY 1
