SELECT topic, date_trunc('minute', publish_ts) AS minute_start, count(*) AS messages,
       sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes
FROM telemetry_log GROUP BY topic, date_trunc('minute', publish_ts)
