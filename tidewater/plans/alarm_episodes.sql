WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL),
j AS (SELECT r.*, g.alert_level FROM r JOIN gauges g ON g.gauge_id = r.sensor_id WHERE g.alert_level IS NOT NULL),
b AS (SELECT *, sum(CASE WHEN vc < alert_level THEN 1 ELSE 0 END) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS run FROM j)
SELECT sensor_id AS gauge_id, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS readings, max(vc) AS peak_vc,
       arg_min(ts, seq) AS start_ts, arg_max(ts, seq) AS end_ts
FROM b WHERE vc >= alert_level GROUP BY sensor_id, run
