WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL)
SELECT substring(sensor_id, 1, 5) AS prefix, to_timestamp((ts // 3600) * 3600) AS hour_start,
       count(*) AS readings, sum(vc)::BIGINT AS total_vc
FROM r GROUP BY substring(sensor_id, 1, 5), ts // 3600
