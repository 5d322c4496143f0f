WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL)
SELECT g.gauge_id, to_timestamp((r.ts // 86400) * 86400) AS day_start, g.basin, g.station_name,
       count(*) AS readings, avg(r.vc) AS avg_vc, max(r.vc) AS max_vc,
       CASE WHEN g.alert_level IS NULL THEN NULL ELSE count(*) FILTER (WHERE r.vc >= g.alert_level) END AS at_alert
FROM r JOIN gauges g ON g.gauge_id = r.sensor_id
GROUP BY g.gauge_id, r.ts // 86400, g.basin, g.station_name, g.alert_level
