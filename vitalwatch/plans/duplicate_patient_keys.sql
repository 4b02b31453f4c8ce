SELECT patientId, count(*) AS row_count FROM patient_roster GROUP BY patientId HAVING count(*) >= 2
