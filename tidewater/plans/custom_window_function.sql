WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL),
m AS (SELECT *, epoch_us(arrival_time) // 5000000 AS w,
             avg(vc) OVER (PARTITION BY sensor_id, epoch_us(arrival_time) // 5000000) AS window_mean FROM r)
SELECT sensor_id, to_timestamp(w * 5) AS window_start, seq, vc, window_mean FROM m WHERE vc > window_mean
