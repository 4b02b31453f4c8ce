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
)
SELECT p.publish_id, p.metric, p.unit, c.unit AS catalog_unit, c.normal_bands, c.warning_bands, c.critical_bands
FROM parsed p LEFT JOIN metric_catalog c ON p.metric = c.metric
