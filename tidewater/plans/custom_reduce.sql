WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL)
SELECT to_timestamp((epoch_us(arrival_time) // 5000000) * 5) AS window_start,
       to_timestamp((epoch_us(arrival_time) // 5000000) * 5 + 5) AS window_end,
       sensor_id, arg_max(ts, seq) AS ts, sum(vc)::BIGINT AS vc
FROM r GROUP BY sensor_id, epoch_us(arrival_time) // 5000000
