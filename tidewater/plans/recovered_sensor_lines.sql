WITH s AS (SELECT line_id, string_split(value, ' ') AS old,
                  string_split(trim(regexp_replace(value, '[ \t\r,]+', ' ', 'g'), ' '), ' ') AS new FROM sensor_lines)
SELECT line_id, new[1] AS id, TRY_CAST(string_split(new[2], '.')[1] AS INT)::BIGINT AS ts, TRY_CAST(string_split(new[3], '.')[1] AS INT) AS vc
FROM s
WHERE NOT coalesce(len(old) >= 3 AND regexp_full_match(old[2], '[+-]?[0-9]+') AND regexp_full_match(old[3], '[+-]?[0-9]+')
                   AND TRY_CAST(old[2] AS INT) IS NOT NULL AND TRY_CAST(old[3] AS INT) IS NOT NULL, false)
  AND len(new) = 3 AND regexp_full_match(new[2], '[+-]?[0-9]+([.]0+)?') AND regexp_full_match(new[3], '[+-]?[0-9]+([.]0+)?')
  AND TRY_CAST(string_split(new[2], '.')[1] AS INT) IS NOT NULL AND TRY_CAST(string_split(new[3], '.')[1] AS INT) IS NOT NULL
