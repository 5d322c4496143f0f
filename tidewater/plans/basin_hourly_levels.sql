WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL)
SELECT g.basin, to_timestamp((r.ts // 3600) * 3600) AS hour_start, count(*) AS readings,
       count(DISTINCT g.gauge_id) AS gauges, avg(r.vc) AS avg_vc, max(r.vc) AS max_vc
FROM r JOIN gauges g ON g.gauge_id = r.sensor_id GROUP BY g.basin, r.ts // 3600
