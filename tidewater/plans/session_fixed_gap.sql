WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL),
o AS (SELECT *, epoch_us(arrival_time) AS t,
             max(epoch_us(arrival_time) + 5000000) OVER (PARTITION BY sensor_id ORDER BY epoch_us(arrival_time), seq
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM r),
s AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR t > prev_end THEN 1 ELSE 0 END)
             OVER (PARTITION BY sensor_id ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT sensor_id, make_timestamptz(min(t)) AS session_start, make_timestamptz(max(t) + 5000000) AS session_end,
       count(*) AS readings, sum(vc)::BIGINT AS total_vc
FROM s GROUP BY sensor_id, sid
