WITH r AS (SELECT line_no, metric, value::FLOAT AS value, alertLevel AS upstream_level FROM replay_readings)
SELECT line_no, metric, value, upstream_level, coalesce(CASE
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
FROM r
