SELECT patientId, name,
       CASE WHEN regexp_full_match(dateOfBirth, '\d{4}-\d{2}-\d{2}') THEN strftime(try_strptime(dateOfBirth, '%Y-%m-%d'), '%Y-%m-%d') END AS dateOfBirth,
       gender, ward,
       CASE WHEN regexp_full_match(medicalHistory, '\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]')
          THEN '[' || array_to_string(list_transform(regexp_extract_all(medicalHistory, '''[^'']*''|"[^"]*"'), lambda x: '''' || x[2:-2] || ''''), ', ') || ']' END AS medicalHistory,
       CASE WHEN regexp_full_match(assignedDevices, '\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]')
          THEN '[' || array_to_string(list_transform(regexp_extract_all(assignedDevices, '''[^'']*''|"[^"]*"'), lambda x: '''' || x[2:-2] || ''''), ', ') || ']' END AS assignedDevices
FROM patient_roster
