WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL)
SELECT seq, sensor_id, vc, row_number() OVER (PARTITION BY sensor_id, vc ORDER BY seq) AS value_count FROM r
