WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL),
e AS (SELECT *, ts * 1000 AS et, (ts * 1000 // 5000) * 5000 AS ws,
             max(ts * 1000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM r),
t AS (SELECT *, mx - 3000 - 1 AS wm FROM e)
SELECT seq, sensor_id, ts, make_timestamptz(ws * 1000) AS window_start, wm AS watermark_ms,
       CASE WHEN wm IS NULL OR wm < ws + 5000 - 1 THEN 'on_time'
            WHEN wm < ws + 5000 - 1 + 5000 THEN 'late_accepted' ELSE 'too_late' END AS status
FROM t
