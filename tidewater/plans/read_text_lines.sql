SELECT line_id, source_file, line_no, value FROM sensor_lines
