SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings
