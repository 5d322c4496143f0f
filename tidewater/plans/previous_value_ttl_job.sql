WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL),
p AS (SELECT *, lag(vc) OVER (PARTITION BY sensor_id ORDER BY seq) AS pv,
             lag(arrival_time) OVER (PARTITION BY sensor_id ORDER BY seq) AS pt FROM r)
SELECT seq, sensor_id, vc, CASE WHEN epoch_us(arrival_time) - epoch_us(pt) < 5000000 THEN pv END AS previous_vc FROM p
