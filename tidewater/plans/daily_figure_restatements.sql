WITH r AS (SELECT DISTINCT seq, sensor_id, ts // 86400 AS day, vc, arrival_time FROM gauge_readings WHERE vc IS NOT NULL),
l AS (SELECT *, epoch_us(arrival_time) < (day + 1) * 86400000000 AS on_time FROM r)
SELECT sensor_id, to_timestamp(day * 86400) AS day_start,
       count(*) FILTER (on_time) AS first_readings, avg(vc) FILTER (on_time) AS first_avg_vc, max(vc) FILTER (on_time) AS first_max_vc,
       count(*) AS final_readings, avg(vc) AS final_avg_vc, max(vc) AS final_max_vc
FROM l GROUP BY sensor_id, day HAVING bool_or(NOT on_time)
