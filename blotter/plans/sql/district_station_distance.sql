SELECT i.INCIDENT_NUMBER, i.DISTRICT, i.Lat, i.Long,
       111 * sqrt(pow(i.Lat - s.Lat, 2) + pow(i.Long - s.Long, 2)) AS distance_km
FROM incidents i LEFT JOIN district_stations s ON i.DISTRICT = s.District_Code
