SELECT 'patient_roster' AS table_name, count(*) AS row_count FROM patient_roster
UNION ALL SELECT 'device_roster', count(*) FROM device_roster
UNION ALL SELECT 'replay_readings', count(*) FROM replay_readings
