SELECT line_no, metric, CASE metric WHEN 'HeartRate' THEN 'patient.heartrate' WHEN 'Temperature' THEN 'patient.temperature'
    WHEN 'OxygenLevel' THEN 'patient.oxygen' WHEN 'BloodPressure' THEN 'patient.bloodpressure'
    WHEN 'RespiratoryRate' THEN 'patient.respiratoryrate' END AS topic FROM replay_readings WHERE (CASE metric WHEN 'HeartRate' THEN 'patient.heartrate' WHEN 'Temperature' THEN 'patient.temperature'
    WHEN 'OxygenLevel' THEN 'patient.oxygen' WHEN 'BloodPressure' THEN 'patient.bloodpressure'
    WHEN 'RespiratoryRate' THEN 'patient.respiratoryrate' END) IS NOT NULL
