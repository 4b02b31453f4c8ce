SELECT line_no, "timestamp", patientId,
       deviceId, metric, CASE WHEN isnan(value) THEN 'NaN' ELSE value::VARCHAR END AS value,
       unit, alertLevel
FROM replay_readings
