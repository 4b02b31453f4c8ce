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
),
bounds(metric, bound) AS (VALUES ('HeartRate', 40.0), ('HeartRate', 50.0), ('HeartRate', 120.0), ('HeartRate', 150.0),
    ('Temperature', 35.0), ('Temperature', 38.0), ('Temperature', 39.5), ('OxygenLevel', 90.0), ('OxygenLevel', 93.0),
    ('BloodPressure', 70.0), ('BloodPressure', 130.0), ('BloodPressure', 180.0),
    ('RespiratoryRate', 8.0), ('RespiratoryRate', 10.0), ('RespiratoryRate', 24.0), ('RespiratoryRate', 30.0)),
hits AS (SELECT b.metric, b.bound::DOUBLE AS bound, b.bound::FLOAT AS value, count(*) AS readings
         FROM parsed p JOIN bounds b ON p.metric = b.metric AND p.value = b.bound::FLOAT
         GROUP BY b.metric, b.bound)
SELECT metric, bound, CASE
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
    ELSE 'normal' END AS level, readings FROM hits
