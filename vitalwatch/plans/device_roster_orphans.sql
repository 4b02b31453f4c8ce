SELECT d.deviceId, d.patientId FROM device_roster d
WHERE d.patientId IS NOT NULL AND d.patientId NOT IN (SELECT patientId FROM patient_roster WHERE patientId IS NOT NULL)
