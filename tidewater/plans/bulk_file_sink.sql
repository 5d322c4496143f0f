WITH d AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time FROM gauge_readings)
SELECT seq, sensor_id, ts, vc, arrival_time, strftime(make_timestamp(ts * 1000000), '%Y-%m-%d %H') AS bucket FROM d
