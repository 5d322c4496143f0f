WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc FROM gauge_readings WHERE vc IS NOT NULL),
p AS (SELECT sensor_id, ts // 3600 AS h, max(vc) AS peak FROM r GROUP BY sensor_id, ts // 3600)
SELECT g.basin, to_timestamp(p.h * 3600) AS hour_start, count(*) AS gauges_reporting,
       count(*) FILTER (WHERE p.peak >= g.alert_level) AS gauges_at_alert
FROM p JOIN gauges g ON g.gauge_id = p.sensor_id GROUP BY g.basin, p.h
