WITH r AS (SELECT * FROM gauge_readings WHERE vc IS NOT NULL),
l AS (SELECT DISTINCT ON (sensor_id) sensor_id, ts, vc FROM r ORDER BY sensor_id, ts DESC, seq DESC),
a AS (SELECT sensor_id, max(arrival_time) AS at FROM r GROUP BY sensor_id)
SELECT gauge_id, basin, l.ts AS last_ts, l.vc AS last_vc, l.vc >= alert_level AS in_alarm,
       (epoch_us((SELECT max(arrival_time) FROM r)) - epoch_us(a.at)) // 1000000 AS silent_s
FROM gauges LEFT JOIN l ON l.sensor_id = gauge_id LEFT JOIN a ON a.sensor_id = gauge_id
