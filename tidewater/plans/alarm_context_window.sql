WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL),
l AS (SELECT r.*, g.alert_level,
             list(vc) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS last5
      FROM r LEFT JOIN gauges g ON g.gauge_id = r.sensor_id)
SELECT seq, sensor_id, vc, alert_level, last5 FROM l WHERE vc >= alert_level
