SELECT line_no, '{' || array_to_string(list_filter([
    CASE WHEN to_json("timestamp") IS NOT NULL THEN '"timestamp":' || to_json("timestamp") END,
    CASE WHEN to_json("patientId") IS NOT NULL THEN '"patientId":' || to_json("patientId") END,
    CASE WHEN to_json("deviceId") IS NOT NULL THEN '"deviceId":' || to_json("deviceId") END,
    CASE WHEN to_json("metric") IS NOT NULL THEN '"metric":' || to_json("metric") END,
    CASE WHEN CASE WHEN isnan("value") THEN 'NaN' ELSE "value"::VARCHAR END IS NOT NULL THEN '"value":' || CASE WHEN isnan("value") THEN 'NaN' ELSE "value"::VARCHAR END END,
    CASE WHEN to_json("unit") IS NOT NULL THEN '"unit":' || to_json("unit") END,
    CASE WHEN to_json("alertLevel") IS NOT NULL THEN '"alertLevel":' || to_json("alertLevel") END], lambda x: x IS NOT NULL), ',') || '}' AS message
FROM replay_readings
