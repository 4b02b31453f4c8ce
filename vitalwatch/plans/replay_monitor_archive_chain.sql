WITH n AS (
    SELECT metric, value, row_number() OVER (ORDER BY line_no) - 1 AS seq FROM replay_readings
), sent AS (
    SELECT metric, value::FLOAT AS value FROM n
    WHERE metric IN ('HeartRate', 'Temperature', 'OxygenLevel', 'BloodPressure', 'RespiratoryRate')
    UNION ALL
    SELECT 'HeartRate', 200.0::FLOAT FROM n WHERE seq > 0 AND seq % 500 = 0
), graded AS (
    SELECT metric, coalesce(CASE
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
    ELSE 'normal' END, 'normal') AS level FROM sent
), docs AS (
    SELECT CASE metric WHEN 'HeartRate' THEN 'heartrate' WHEN 'Temperature' THEN 'temperature'
                WHEN 'OxygenLevel' THEN 'oxygen' WHEN 'BloodPressure' THEN 'bloodpressure'
                ELSE 'respiratoryrate' END AS collection FROM graded
    UNION ALL
    SELECT 'alerts_' || level FROM graded WHERE level IN ('warning', 'critical')
)
SELECT collection, count(*) AS documents FROM docs GROUP BY collection
