WITH t AS (
    SELECT patientId, CASE WHEN regexp_full_match(medicalHistory, '\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]')
          THEN list_transform(regexp_extract_all(medicalHistory, '''[^'']*''|"[^"]*"'), lambda x: x[2:-2]) END AS items,
           dateOfBirth IS NULL OR NOT regexp_full_match(dateOfBirth, '\d{4}-\d{2}-\d{2}') OR try_strptime(dateOfBirth, '%Y-%m-%d') IS NULL AS bad_date,
           coalesce(gender NOT IN ('M', 'F'), true) AS bad_gender,
           coalesce(ward NOT IN ('Cardiology', 'ICU', 'General', 'Pediatrics', 'Neurology'), true) AS bad_ward
    FROM patient_roster
), r AS (
    SELECT patientId, list_filter([CASE WHEN bad_date THEN 'bad_date' END, CASE WHEN bad_gender THEN 'bad_gender' END,
           CASE WHEN bad_ward THEN 'bad_ward' END,
           CASE WHEN items IS NULL OR len(list_filter(items, lambda x: x NOT IN ('hypertension', 'diabetes', 'asthma', 'none'))) > 0
                THEN 'bad_history' END], lambda x: x IS NOT NULL) AS reasons
    FROM t
)
SELECT patientId, reasons FROM r WHERE len(reasons) > 0
