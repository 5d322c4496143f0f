WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL),
b AS (SELECT *, epoch_us(arrival_time) // 2000000 AS k FROM r),
x AS (SELECT b.*, (k - i) * 2 AS s FROM b, range(0, 5) t(i))
SELECT sensor_id, to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end,
       count(*) AS readings, sum(vc)::BIGINT AS total_vc
FROM x GROUP BY sensor_id, s
