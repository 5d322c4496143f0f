WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL)
SELECT seq, sensor_id, vc,
       (sum(vc) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING))::DOUBLE
       / (count(*) OVER (PARTITION BY sensor_id ORDER BY seq ROWS UNBOUNDED PRECEDING)) AS running_avg FROM r
