WITH n AS (SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS seq FROM replay_readings)
SELECT seq, false AS canary, "timestamp", patientId, deviceId, metric, value, unit, alertLevel FROM n
UNION ALL
SELECT seq, true, "timestamp", patientId, deviceId, 'HeartRate', 200.0::DOUBLE, unit, 'critical' FROM n
WHERE seq > 0 AND seq % 500 = 0
