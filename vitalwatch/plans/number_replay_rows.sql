SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS seq FROM replay_readings
