WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL),
j AS (SELECT r.seq, r.sensor_id, r.ts, g.report_interval_s FROM r JOIN gauges g ON g.gauge_id = r.sensor_id
      WHERE g.report_interval_s IS NOT NULL),
p AS (SELECT *, lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS prev_ts FROM j)
SELECT sensor_id AS gauge_id, prev_ts AS gap_start_ts, ts AS gap_end_ts, ts - prev_ts AS gap_s
FROM p WHERE ts - prev_ts > 3 * report_interval_s::BIGINT
