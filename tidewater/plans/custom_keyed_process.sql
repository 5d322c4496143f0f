WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL),
p AS (SELECT *, coalesce(lag(vc) OVER (PARTITION BY sensor_id ORDER BY seq), 0) AS previous_vc FROM r)
SELECT seq, sensor_id, vc, previous_vc FROM p WHERE abs(vc::BIGINT - previous_vc::BIGINT) > 10
