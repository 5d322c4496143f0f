WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL)
SELECT sensor_id, to_timestamp((epoch_us(arrival_time) // 5000000) * 5) AS window_start,
       to_timestamp((epoch_us(arrival_time) // 5000000) * 5 + 5) AS window_end, sum(vc)::DOUBLE / count(*) AS avg_vc
FROM r GROUP BY sensor_id, epoch_us(arrival_time) // 5000000
