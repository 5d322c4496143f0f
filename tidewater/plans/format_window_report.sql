WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL),
g AS (
  SELECT sensor_id, (epoch_us(arrival_time) // 5000000) * 5 AS s, count(*) AS n,
         string_agg('WaterSenor{id=''' || coalesce(sensor_id, 'null') || ''', ts=' || ts || ', vc=' || vc || '}', ', ' ORDER BY seq) AS items
  FROM r GROUP BY sensor_id, epoch_us(arrival_time) // 5000000)
SELECT sensor_id, to_timestamp(s) AS window_start,
       'key=' || coalesce(sensor_id, 'null') || '的窗口[' || strftime(make_timestamp(s * 1000000), '%Y-%m-%d %H:%M:%S')
       || ',' || strftime(make_timestamp((s + 5) * 1000000), '%Y-%m-%d %H:%M:%S') || ')包含' || n || '条数据==>[' || items || ']' AS line
FROM g
