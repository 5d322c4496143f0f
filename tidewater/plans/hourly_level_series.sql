WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc FROM gauge_readings WHERE vc IS NOT NULL),
h AS (SELECT sensor_id, ts // 3600 AS hour, count(*) AS readings, avg(vc) AS level FROM r GROUP BY ALL),
n AS (SELECT *, lead(hour) OVER w AS next_hour, lead(level) OVER w AS next_level FROM h WINDOW w AS (PARTITION BY sensor_id ORDER BY hour)),
f AS (SELECT *, unnest(generate_series(hour, coalesce(next_hour - 1, hour))) AS place FROM n)
SELECT sensor_id, to_timestamp(place * 3600) AS hour_start, CASE WHEN place = hour THEN readings ELSE 0 END AS readings,
       CASE WHEN place = hour THEN level ELSE level + (next_level - level) * (place - hour) / (next_hour - hour) END AS level
FROM f
