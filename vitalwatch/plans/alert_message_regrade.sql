WITH msgs AS (
    SELECT publish_id, topic, try(decode(payload)) AS txt FROM telemetry_log
    WHERE topic IN ('patient.alerts.critical', 'patient.alerts.warning')
), docs AS (
    SELECT publish_id, topic,
           CASE WHEN coalesce(json_valid(txt), false) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS doc
    FROM msgs
), parsed AS (
    SELECT publish_id, topic,
           json_extract_string(doc, '$.metric') AS metric,
           CASE WHEN json_type(doc, '$.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
                THEN json_extract(doc, '$.value')::DOUBLE::FLOAT END AS value,
           json_extract_string(doc, '$.alertLevel') AS alertLevel
    FROM docs
), g AS (SELECT publish_id, topic, alertLevel, coalesce(CASE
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
    ELSE 'normal' END, 'normal') AS graded_level FROM parsed)
SELECT publish_id, topic, alertLevel, graded_level,
       coalesce(alertLevel = graded_level AND ((alertLevel = 'critical' AND topic = 'patient.alerts.critical')
                OR (alertLevel = 'warning' AND topic = 'patient.alerts.warning')), false) AS consistent
FROM g
