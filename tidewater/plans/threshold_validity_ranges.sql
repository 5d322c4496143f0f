WITH r AS (SELECT DISTINCT seq, sensor_id, ts, vc, arrival_time, source FROM gauge_readings WHERE vc IS NOT NULL),
u AS (SELECT DISTINCT update_id, seq, threshold FROM threshold_updates),
o AS (SELECT update_id, threshold, seq AS from_seq, lead(seq) OVER (ORDER BY seq, update_id) AS to_seq FROM u)
SELECT o.update_id, o.threshold, o.from_seq, o.to_seq,
       (SELECT count(*) FROM r WHERE r.seq > o.from_seq AND (o.to_seq IS NULL OR r.seq <= o.to_seq)) AS readings
FROM o
