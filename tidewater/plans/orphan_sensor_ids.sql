WITH r AS (SELECT DISTINCT seq, sensor_id FROM gauge_readings)
SELECT sensor_id, count(*) AS readings, min(seq) AS first_seq, max(seq) AS last_seq
FROM r WHERE sensor_id IS NULL OR sensor_id NOT IN (SELECT gauge_id FROM gauges)
GROUP BY sensor_id
