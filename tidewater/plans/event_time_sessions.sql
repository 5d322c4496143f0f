WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL),
o AS (SELECT *, max(ts + 21600) OVER (PARTITION BY sensor_id ORDER BY ts, seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM r),
s AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR ts > prev_end THEN 1 ELSE 0 END)
             OVER (PARTITION BY sensor_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT sensor_id, min(ts) AS session_start, max(ts) + 21600 AS session_end, count(*) AS readings,
       sum(vc)::BIGINT AS total_vc
FROM s GROUP BY sensor_id, sid
