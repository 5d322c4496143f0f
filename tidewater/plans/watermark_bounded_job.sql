WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL),
e AS (SELECT *, ts * 1000 AS et, (ts * 1000 // 5000) * 5000 AS ws,
             max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM r),
t AS (SELECT *, mx - 3000 - 1 AS wm FROM e)
SELECT sensor_id, make_timestamptz(ws * 1000) AS window_start, make_timestamptz((ws + 5000) * 1000) AS window_end,
       count(*) AS readings, sum(vc)::BIGINT AS total_vc
FROM t WHERE wm IS NULL OR wm < ws + 5000 - 1 GROUP BY sensor_id, ws
