WITH msgs AS (
    SELECT publish_id, topic, try(decode(payload)) AS txt FROM telemetry_log
    WHERE topic IN ('patient.alerts.critical', 'patient.alerts.warning')
), docs AS (
    SELECT publish_id, topic,
           CASE WHEN coalesce(json_valid(txt), false) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS doc
    FROM msgs
)
SELECT publish_id, topic,
       json_extract_string(doc, '$.patientId') AS patientId,
       json_extract_string(doc, '$.deviceId') AS deviceId,
       json_extract_string(doc, '$.metric') AS metric,
       CASE WHEN json_type(doc, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
            THEN json_extract(doc, '$.value')::DOUBLE::FLOAT END AS value,
       json_extract_string(doc, '$.unit') AS unit,
       json_extract_string(doc, '$.alertLevel') AS alertLevel,
       json_extract_string(doc, '$.timestamp') AS "timestamp"
FROM docs
