WITH msgs AS (
    SELECT publish_id, topic, publish_ts, try(decode(payload)) AS txt
    FROM telemetry_log
    WHERE topic IN ('patient.heartrate', 'patient.temperature', 'patient.oxygen',
                    'patient.bloodpressure', 'patient.respiratoryrate')
), docs AS (
    SELECT publish_id, topic, publish_ts,
           CASE WHEN coalesce(json_valid(txt), false) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS doc
    FROM msgs
), parsed AS (
    SELECT publish_id, topic, publish_ts,
           json_extract_string(doc, '$.timestamp') AS "timestamp",
           json_extract_string(doc, '$.patientId') AS patientId,
           json_extract_string(doc, '$.deviceId') AS deviceId,
           json_extract_string(doc, '$.metric') AS metric,
           CASE WHEN json_type(doc, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                THEN json_extract(doc, '$.value')::DOUBLE::FLOAT END AS value,
           json_extract_string(doc, '$.unit') AS unit,
           json_extract_string(doc, '$.alertLevel') AS alertLevel
    FROM docs
), graded AS (
    SELECT publish_id, topic, publish_ts, "timestamp", patientId, deviceId, metric, value, unit,
           coalesce(CASE
    WHEN metric = 'HeartRate' THEN CASE WHEN value < 40 OR value > 150 THEN 'critical'
                                        WHEN value < 50 OR value > 120 THEN 'warning' ELSE 'normal' END
    WHEN metric = 'Temperature' THEN CASE WHEN value < 35 OR value > 39.5 THEN 'critical'
                                          WHEN value > 38 THEN 'warning' ELSE 'normal' END
    WHEN metric = 'OxygenLevel' THEN CASE WHEN value < 90 THEN 'critical'
                                          WHEN value < 93 THEN 'warning' ELSE 'normal' END
    WHEN metric = 'BloodPressure' THEN CASE WHEN value < 70 OR value > 180 THEN 'critical'
                                            WHEN value > 130 THEN 'warning' ELSE 'normal' END
    WHEN metric = 'RespiratoryRate' THEN CASE WHEN value < 8 OR value > 30 THEN 'critical'
                                              WHEN value < 10 OR value > 24 THEN 'warning' ELSE 'normal' END
    ELSE 'normal' END, 'normal') AS alertLevel
    FROM parsed
)
SELECT publish_id, CASE WHEN alertLevel = 'critical' THEN 'patient.alerts.critical' ELSE 'patient.alerts.warning' END AS topic,
       '{' || array_to_string(list_filter([
    CASE WHEN to_json("patientId") IS NOT NULL THEN '"patientId":' || to_json("patientId") END,
    CASE WHEN to_json("deviceId") IS NOT NULL THEN '"deviceId":' || to_json("deviceId") END,
    CASE WHEN to_json("metric") IS NOT NULL THEN '"metric":' || to_json("metric") END,
    CASE WHEN CASE WHEN isnan("value") THEN 'NaN' ELSE "value"::VARCHAR END IS NOT NULL THEN '"value":' || CASE WHEN isnan("value") THEN 'NaN' ELSE "value"::VARCHAR END END,
    CASE WHEN to_json("unit") IS NOT NULL THEN '"unit":' || to_json("unit") END,
    CASE WHEN to_json("alertLevel") IS NOT NULL THEN '"alertLevel":' || to_json("alertLevel") END,
    CASE WHEN to_json("timestamp") IS NOT NULL THEN '"timestamp":' || to_json("timestamp") END], lambda x: x IS NOT NULL), ',') || '}' AS message
FROM graded WHERE alertLevel IN ('warning', 'critical')
