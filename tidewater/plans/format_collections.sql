WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL),
t AS (SELECT seq, sensor_id,
       list_slice(list_sort(list(vc) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 'DESC'), 1, 3) AS top3
      FROM r)
SELECT seq, '传感器id为' || coalesce(sensor_id, 'null') || '，最大的三个水位值=[' || array_to_string(top3, ', ') || ']' AS message FROM t
