WITH r AS (SELECT DISTINCT seq, ts, arrival_time, source FROM gauge_readings),
d AS (SELECT *, epoch_us(arrival_time) // 1000000 - ts AS delay_s FROM r)
SELECT source, to_timestamp((epoch_us(arrival_time) // 86400000000) * 86400) AS day_start, count(*) AS readings,
       count(*) FILTER (WHERE delay_s > 60) AS late, count(*) FILTER (WHERE delay_s < 0) AS future,
       max(delay_s) AS max_delay_s
FROM d GROUP BY source, epoch_us(arrival_time) // 86400000000
