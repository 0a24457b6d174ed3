WITH r AS (SELECT *, nullif(regexp_replace(upper(regexp_replace(STREET, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g')), '[\s\x0B\x85\p{Z}]+', ' ', 'g'), '') AS s,
                  Lat IS NULL OR Long IS NULL OR (Lat = -1.0 AND Long = -1.0) AS missing FROM incidents),
n AS (SELECT OFFENSE_CODE AS code, OFFENSE_CODE_GROUP AS g, count(*) AS n FROM r
      WHERE OFFENSE_CODE IS NOT NULL AND OFFENSE_CODE_GROUP IS NOT NULL GROUP BY 1, 2),
best AS (SELECT code, g FROM n QUALIFY row_number() OVER (PARTITION BY code ORDER BY n DESC, g) = 1),
place AS (SELECT DISTRICT AS d, s AS on_street, avg(Lat) AS la, avg(Long) AS lo FROM r
          WHERE NOT missing AND DISTRICT IS NOT NULL AND s IS NOT NULL GROUP BY 1, 2)
SELECT INCIDENT_NUMBER, OFFENSE_CODE, coalesce(OFFENSE_CODE_GROUP, g) AS OFFENSE_CODE_GROUP, DISTRICT, STREET,
       CASE WHEN missing THEN la ELSE Lat END AS Lat, CASE WHEN missing THEN lo ELSE Long END AS Long,
       OFFENSE_CODE_GROUP IS NULL AND g IS NOT NULL AS group_filled, missing AND on_street IS NOT NULL AS place_filled
FROM r LEFT JOIN best ON OFFENSE_CODE = code LEFT JOIN place ON DISTRICT = d AND s = on_street
