SELECT deviceId, type, manufacturer,
       CASE WHEN regexp_full_match(capabilities, '\[\s*(?:(?:''[^'']*''|"[^"]*")(?:\s*,\s*(?:''[^'']*''|"[^"]*"))*)?\s*\]')
          THEN '[' || array_to_string(list_transform(regexp_extract_all(capabilities, '''[^'']*''|"[^"]*"'), lambda x: '''' || x[2:-2] || ''''), ', ') || ']' END AS capabilities, patientId,
       CASE WHEN regexp_full_match(installedAt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
            THEN strftime(try_strptime(rpad(replace(replace(installedAt, 'Z', ''), 'T', ' ') || CASE WHEN installedAt LIKE '%.%' THEN '' ELSE '.' END, 26, '0'), '%Y-%m-%d %H:%M:%S.%f'), '%Y-%m-%dT%H:%M:%S.%fZ') END AS installedAt
FROM device_roster
