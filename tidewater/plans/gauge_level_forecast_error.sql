WITH r AS (SELECT DISTINCT seq, sensor_id, ts // 3600 AS hour, vc FROM gauge_readings WHERE vc IS NOT NULL),
m AS (SELECT sensor_id, hour, avg(vc) AS forecast FROM r GROUP BY ALL)
SELECT r.sensor_id, to_timestamp((r.hour // 24) * 86400) AS day_start, count(*) AS compared, avg(vc) AS avg_vc,
       avg(forecast) AS avg_forecast, avg(abs(vc - forecast)) AS mean_abs_error
FROM r JOIN m ON r.sensor_id IS NOT DISTINCT FROM m.sensor_id AND m.hour = r.hour - 24
GROUP BY r.sensor_id, r.hour // 24
