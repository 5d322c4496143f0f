WITH r AS (SELECT DISTINCT seq, arrival_time, source FROM gauge_readings),
p AS (SELECT *, lag(arrival_time) OVER (PARTITION BY source ORDER BY arrival_time, seq) AS prev FROM r)
SELECT source, prev AS gap_start, arrival_time AS gap_end, (epoch_us(arrival_time) - epoch_us(prev)) / 1e6 AS gap_s
FROM p WHERE (epoch_us(arrival_time) - epoch_us(prev)) / 1e6 > 900
