WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL),
u AS (SELECT DISTINCT update_id, seq, threshold FROM threshold_updates),
a AS (SELECT r.seq, r.sensor_id, r.vc,
             coalesce((SELECT arg_max(u.threshold, (u.seq, u.update_id)) FROM u WHERE u.seq < r.seq), 0) AS threshold
      FROM r)
SELECT seq, sensor_id, vc, threshold FROM a WHERE vc > threshold
