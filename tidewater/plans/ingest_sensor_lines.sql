SELECT line_id, split_part(value, ' ', 1) AS id, CAST(split_part(value, ' ', 2) AS INTEGER)::BIGINT AS ts,
       CAST(split_part(value, ' ', 3) AS INTEGER) AS vc, to_timestamp(CAST(split_part(value, ' ', 2) AS INTEGER)) AS event_time
FROM sensor_lines
WHERE regexp_matches(split_part(value, ' ', 2), '^[+-]?[0-9]+$') AND regexp_matches(split_part(value, ' ', 3), '^[+-]?[0-9]+$')
       AND len(string_split(value, ' ')) >= 3 AND TRY_CAST(split_part(value, ' ', 2) AS INTEGER) IS NOT NULL
       AND TRY_CAST(split_part(value, ' ', 3) AS INTEGER) IS NOT NULL
