WITH r AS (SELECT DISTINCT seq, sensor_id, ts, arrival_time FROM gauge_readings),
g AS (SELECT *, max(ts) OVER (ORDER BY seq) AS top, max(ts) OVER (PARTITION BY sensor_id ORDER BY seq) AS last_ts FROM r),
held AS (SELECT sensor_id, last_ts, min(seq) AS since FROM g GROUP BY ALL),
spans AS (SELECT *, lead(since) OVER (PARTITION BY sensor_id ORDER BY since) AS until FROM held),
tops AS (SELECT top, min(seq) AS seq FROM g GROUP BY top),
shown AS (SELECT sensor_id, last_ts, until, greatest(since, seq) AS alert_seq FROM spans ASOF JOIN tops ON last_ts + 21603 < top)
SELECT shown.sensor_id, last_ts, alert_seq, arrival_time AS alerted_at FROM shown JOIN r ON r.seq = alert_seq
WHERE until IS NULL OR alert_seq < until
