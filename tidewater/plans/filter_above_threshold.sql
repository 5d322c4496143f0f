WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL)
SELECT seq, sensor_id, ts, vc FROM r WHERE vc > 0
