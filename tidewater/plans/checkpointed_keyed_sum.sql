WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL)
SELECT sensor_id, count(*) AS readings, sum(vc)::BIGINT AS total_vc FROM r GROUP BY sensor_id
