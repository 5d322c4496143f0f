WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL),
e AS (SELECT *, ts * 1000 AS et, (ts * 1000 // 5000) * 5000 AS ws,
             max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM r),
t AS (SELECT *, mx - 3000 - 1 AS wm FROM e),
s AS (SELECT *, CASE WHEN wm IS NULL OR wm < ws + 5000 - 1 THEN 'on_time'
            WHEN wm < ws + 5000 - 1 + 5000 THEN 'late_accepted' ELSE 'too_late' END AS status FROM t),
o AS (SELECT sensor_id, ws, count(*) AS n0, sum(vc)::BIGINT AS s0 FROM s WHERE status = 'on_time' GROUP BY sensor_id, ws),
l AS (SELECT sensor_id, ws, row_number() OVER (PARTITION BY sensor_id, ws ORDER BY seq) AS firing,
             sum(vc) OVER (PARTITION BY sensor_id, ws ORDER BY seq ROWS UNBOUNDED PRECEDING) AS sl
      FROM s WHERE status = 'late_accepted')
SELECT sensor_id, make_timestamptz(ws * 1000) AS window_start, make_timestamptz((ws + 5000) * 1000) AS window_end,
       0 AS firing, n0 AS readings, s0 AS total_vc FROM o
UNION ALL
SELECT l.sensor_id, make_timestamptz(l.ws * 1000), make_timestamptz((l.ws + 5000) * 1000), l.firing::INTEGER,
       coalesce(o.n0, 0) + l.firing, (coalesce(o.s0, 0) + l.sl)::BIGINT
FROM l LEFT JOIN o ON o.sensor_id IS NOT DISTINCT FROM l.sensor_id AND o.ws = l.ws
