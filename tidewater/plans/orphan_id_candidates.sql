WITH r AS (SELECT DISTINCT seq, sensor_id FROM gauge_readings),
o AS (SELECT sensor_id, count(*) AS readings FROM r
      WHERE sensor_id IS NOT NULL AND sensor_id NOT IN (SELECT gauge_id FROM gauges) GROUP BY sensor_id)
SELECT o.sensor_id, g.gauge_id AS candidate_gauge_id, o.readings
FROM o LEFT JOIN gauges g
  ON g.gauge_id = upper(trim(replace(translate(o.sensor_id, '‐‑‒–—−', '------'), chr(160), ' ')))
