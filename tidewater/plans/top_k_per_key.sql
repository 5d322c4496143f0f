WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL),
k AS (SELECT sensor_id, vc, seq, row_number() OVER (PARTITION BY sensor_id ORDER BY vc DESC, seq) AS rank FROM r)
SELECT sensor_id, rank::INTEGER AS rank, vc, seq FROM k WHERE rank <= 3
