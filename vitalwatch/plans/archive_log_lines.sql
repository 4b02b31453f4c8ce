WITH msgs AS (
    SELECT publish_id, topic, try(decode(payload)) AS txt FROM telemetry_log
), docs AS (
    SELECT publish_id, topic,
           CASE WHEN coalesce(json_valid(txt), false) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS doc
    FROM msgs
), fields AS (
    SELECT publish_id, topic, doc IS NOT NULL AS is_object,
           CASE WHEN doc IS NOT NULL THEN list_sort(list_distinct(json_keys(doc))) END AS field_names,
           CASE json_type(doc, '$.patientId') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.patientId') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.patientId')::VARCHAR END AS patientId,
           CASE json_type(doc, '$.metric') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.metric') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.metric')::VARCHAR END AS metric,
           CASE json_type(doc, '$.value') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.value') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.value')::VARCHAR END AS value_text,
           CASE json_type(doc, '$.alertLevel') WHEN 'VARCHAR' THEN json_extract_string(doc, '$.alertLevel') WHEN 'NULL' THEN NULL ELSE json_extract(doc, '$.alertLevel')::VARCHAR END AS alertLevel
    FROM docs
)
SELECT publish_id, '[' || topic || '] Patient ' || coalesce(patientId, '?') || ' - ' || coalesce(metric, '?') || ': '
       || coalesce(value_text, '?') || ' (' || coalesce(alertLevel, '?') || ')' AS line
FROM fields WHERE (CASE WHEN contains(topic, 'heartrate') THEN 'heartrate'
     WHEN contains(topic, 'temperature') THEN 'temperature'
     WHEN contains(topic, 'oxygen') THEN 'oxygen'
     WHEN contains(topic, 'bloodpressure') THEN 'bloodpressure'
     WHEN contains(topic, 'respiratoryrate') THEN 'respiratoryrate'
     WHEN contains(topic, 'critical') THEN 'alerts_critical'
     WHEN contains(topic, 'warning') THEN 'alerts_warning' END) IS NOT NULL
