WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL)
SELECT seq, sensor_id, 'WaterSenor{id=''' || coalesce(sensor_id, 'null') || ''', ts=' || ts || ', vc=' || vc || '}' AS record,
       vc / 100.0 AS level_m
FROM r
