WITH r AS (
  SELECT DISTINCT seq, sensor_id, ts, vc,
         CASE WHEN sensor_id IS NULL OR sensor_id NOT IN (SELECT gauge_id FROM gauges) THEN 'unknown_sensor'
              WHEN vc IS NULL THEN 'no_level' WHEN vc = 2147483647 THEN 'fault' END AS bad
  FROM gauge_readings),
n AS (SELECT *, vc::BIGINT - lag(vc) OVER w AS p, vc::BIGINT - lead(vc) OVER w AS f FROM r WHERE bad IS NULL
      WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, seq))
SELECT seq, sensor_id, ts, vc, CASE WHEN (p > 10 AND f > 10) OR (p < -10 AND f < -10) THEN 'spike' ELSE 'valid' END AS status FROM n
UNION ALL SELECT seq, sensor_id, ts, vc, bad FROM r WHERE bad IS NOT NULL
