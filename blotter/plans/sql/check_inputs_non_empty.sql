SELECT 'incidents' AS table_name, count(*) AS row_count, count(*) > 0 AS ok FROM incidents
UNION ALL SELECT 'offense_codes', count(*), count(*) > 0 FROM offense_codes
UNION ALL SELECT 'police_districts', count(*), count(*) > 0 FROM police_districts
