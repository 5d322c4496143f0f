WITH t AS (SELECT 'files' AS origin, value FROM sensor_lines UNION ALL
           SELECT 'log', decode(value) FROM relay_records WHERE topic = 'gauge-raw' AND txn_status = 'committed' AND value IS NOT NULL),
s AS (SELECT origin, string_split(value, ' ') AS part FROM t),
p AS (SELECT part[1] AS sensor_id, TRY_CAST(part[2] AS INTEGER)::BIGINT AS ts, TRY_CAST(part[3] AS INTEGER) AS vc, origin FROM s
      WHERE regexp_full_match(part[2], '[+-]?[0-9]+') AND regexp_full_match(part[3], '[+-]?[0-9]+')),
a AS (SELECT sensor_id, ts, vc, 'feeds' AS origin FROM gauge_readings UNION ALL FROM p)
SELECT sensor_id, ts, vc, bool_or(origin = 'feeds') AS in_feeds, bool_or(origin = 'files') AS in_files, bool_or(origin = 'log') AS in_log
FROM a WHERE ts IS NOT NULL AND vc IS NOT NULL GROUP BY ALL
