SELECT line_id, source_file, line_no, value FROM sensor_lines
WHERE NOT coalesce(
  regexp_matches(split_part(value, ' ', 2), '^[+-]?[0-9]+$') AND regexp_matches(split_part(value, ' ', 3), '^[+-]?[0-9]+$')
  AND len(string_split(value, ' ')) >= 3 AND TRY_CAST(split_part(value, ' ', 2) AS INTEGER) IS NOT NULL
  AND TRY_CAST(split_part(value, ' ', 3) AS INTEGER) IS NOT NULL, false)
