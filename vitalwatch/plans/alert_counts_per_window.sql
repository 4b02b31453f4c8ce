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
),
t AS (SELECT patientId, alertLevel, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
          THEN try_strptime(rpad(replace(replace("timestamp", 'Z', ''), 'T', ' ') || CASE WHEN "timestamp" LIKE '%.%' THEN '' ELSE '.' END, 26, '0'), '%Y-%m-%d %H:%M:%S.%f') END AS event_time
      FROM graded WHERE alertLevel IN ('warning', 'critical') AND patientId IS NOT NULL)
SELECT patientId, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, event_time) + INTERVAL 10 MINUTE AS window_end,
       count(*) FILTER (WHERE alertLevel = 'warning') AS warnings,
       count(*) FILTER (WHERE alertLevel = 'critical') AS criticals
FROM t WHERE event_time IS NOT NULL GROUP BY patientId, time_bucket(INTERVAL 10 MINUTE, event_time)
