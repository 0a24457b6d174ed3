SELECT * FROM (
  SELECT u.*, [x FOR x IN [
           CASE WHEN year(OCCURRED_ON_DATE) <> YEAR OR month(OCCURRED_ON_DATE) <> MONTH
                  OR dayname(OCCURRED_ON_DATE) <> DAY_OF_WEEK OR hour(OCCURRED_ON_DATE) <> HOUR THEN 'calendar' END,
           CASE WHEN OFFENSE_CODE IS NOT NULL AND NOT EXISTS (FROM offense_codes WHERE CODE = OFFENSE_CODE) THEN 'code' END,
           CASE WHEN DISTRICT IS NOT NULL AND NOT EXISTS (FROM police_districts WHERE District_Code = DISTRICT) THEN 'district' END,
           CASE WHEN INCIDENT_NUMBER IS NULL THEN 'number' END,
           CASE WHEN 111 * sqrt(pow(Lat - 42.33397849555639, 2) + pow(Long + 71.09079628933894, 2)) > 111 THEN 'place' END
         ] IF x IS NOT NULL] AS reasons
  FROM (SELECT DISTINCT * FROM incident_updates) u)
WHERE len(reasons) > 0
