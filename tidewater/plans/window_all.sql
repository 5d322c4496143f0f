WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL)
SELECT to_timestamp((ts // 3600) * 3600) AS window_start, to_timestamp((ts // 3600) * 3600 + 3600) AS window_end,
       count(*) AS readings, sum(vc)::BIGINT AS total_vc, count(DISTINCT sensor_id) AS sensors
FROM r GROUP BY ts // 3600
