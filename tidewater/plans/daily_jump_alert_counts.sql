WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL),
p AS (SELECT *, abs(vc::BIGINT - coalesce(lag(vc) OVER (PARTITION BY sensor_id ORDER BY seq), 0)::BIGINT) AS jump FROM r)
SELECT sensor_id, to_timestamp((ts // 86400) * 86400) AS day_start, count(*) AS alerts, max(jump)::BIGINT AS max_jump
FROM p WHERE jump > 10 GROUP BY sensor_id, ts // 86400
