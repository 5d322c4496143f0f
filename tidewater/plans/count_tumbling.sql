WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL),
p AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS p FROM r)
SELECT sensor_id, (p - 1) // 5 + 1 AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       sum(vc)::BIGINT AS total_vc
FROM p GROUP BY sensor_id, (p - 1) // 5 + 1 HAVING count(*) = 5
