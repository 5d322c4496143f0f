WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL),
e AS (SELECT *, ts * 1000 AS et, (ts * 1000 // 5000) * 5000 AS ws, epoch_ms(arrival_time) // 2000 AS period FROM r),
p AS (SELECT period, max(et) AS pmax FROM e GROUP BY period),
m AS (SELECT period, max(pmax) OVER (ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3001 AS wm FROM p),
t AS (SELECT e.*, m.wm FROM e JOIN m USING (period))
SELECT sensor_id, make_timestamptz(ws * 1000) AS window_start, make_timestamptz((ws + 5000) * 1000) AS window_end,
       count(*) AS readings, sum(vc)::BIGINT AS total_vc
FROM t WHERE wm IS NULL OR wm < ws + 5000 - 1 GROUP BY sensor_id, ws
