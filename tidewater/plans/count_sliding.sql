WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS p,
             count(*) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS n,
             sum(vc) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s
      FROM r)
SELECT sensor_id, seq, n AS readings, s::BIGINT AS total_vc FROM p WHERE p % 2 = 0
