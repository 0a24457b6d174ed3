SELECT INCIDENT_NUMBER, OFFENSE_CODE_GROUP, Lat, Long,
       111 * sqrt(pow(Lat - 42.33397849555639, 2) + pow(Long - -71.09079628933894, 2)) AS distance_km,
       111 * sqrt(pow(Lat - 42.33397849555639, 2) + pow(Long - -71.09079628933894, 2)) <= 111 AS within_radius
FROM incidents
