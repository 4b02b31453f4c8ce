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
r AS (SELECT publish_id, topic, CASE
        WHEN "timestamp" IS NULL AND patientId IS NULL AND deviceId IS NULL AND metric IS NULL AND value IS NULL
             AND unit IS NULL AND alertLevel IS NULL THEN 'unparsed'
        WHEN metric IS NULL OR metric NOT IN ('HeartRate', 'Temperature', 'OxygenLevel', 'BloodPressure', 'RespiratoryRate')
             THEN 'unknown_metric'
        WHEN value IS NULL THEN 'no_value'
        WHEN metric = 'OxygenLevel' AND isnan(value) THEN 'nan_oxygen' END AS reason
      FROM parsed)
SELECT publish_id, topic, reason FROM r WHERE reason IS NOT NULL
