SELECT OFFENSE_CODE_GROUP, count(*) AS "rows"
FROM incidents
WHERE Lat IS NOT NULL AND Long IS NOT NULL
  AND 2 * 6371.0 * asin(sqrt(
        pow(sin(radians(Lat - 42.33397849555639) / 2), 2)
        + cos(radians(42.33397849555639)) * cos(radians(Lat))
          * pow(sin(radians(Long - -71.09079628933894) / 2), 2))) <= 100
GROUP BY 1
