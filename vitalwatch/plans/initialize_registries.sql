SELECT registry, sum(n)::BIGINT AS rows_read, count(*) FILTER (n > 1) AS repeated_keys, max(n) = 1 AS loaded,
       CASE WHEN max(n) = 1 THEN sum(n)::BIGINT ELSE 0 END AS rows_stored
FROM (SELECT 'patients' AS registry, patientId AS id, count(*) AS n FROM patient_roster GROUP BY ALL
      UNION ALL
      SELECT 'devices', deviceId, count(*) FROM device_roster GROUP BY ALL)
GROUP BY registry
