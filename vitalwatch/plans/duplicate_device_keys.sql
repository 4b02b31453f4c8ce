SELECT deviceId, count(*) AS row_count FROM device_roster GROUP BY deviceId HAVING count(*) >= 2
