SELECT DISTRICT, count(*) AS "rows",
       count(*) FILTER (WHERE Lat IS NULL OR Long IS NULL) AS missing,
       count(*) FILTER (WHERE Lat = -1.0 AND Long = -1.0) AS placeholder,
       count(*) FILTER (WHERE Lat IS NOT NULL AND Long IS NOT NULL AND NOT (Lat = -1.0 AND Long = -1.0)
                        AND 111 * sqrt(pow(Lat - 42.33397849555639, 2) + pow(Long - -71.09079628933894, 2)) > 111)
         AS outside
FROM incidents GROUP BY 1
