WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL)
SELECT sensor_id, to_timestamp((ts // 86400) * 86400) AS window_start,
       to_timestamp((ts // 86400) * 86400 + 86400) AS window_end,
       count(*) AS readings, sum(vc)::BIGINT AS total_vc, min(vc) AS min_vc, max(vc) AS max_vc,
       arg_max(ts, seq) AS last_ts
FROM r GROUP BY sensor_id, ts // 86400
