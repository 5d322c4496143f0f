WITH r AS (SELECT DISTINCT seq, source, ts, arrival_time FROM gauge_readings),
f AS (SELECT DISTINCT source AS feed FROM r),
x AS (
  SELECT r.seq, r.source, r.arrival_time, f.feed,
         max(CASE WHEN r.source = f.feed THEN r.ts * 1000 END)
             OVER (PARTITION BY f.feed ORDER BY r.seq ROWS UNBOUNDED PRECEDING) AS feed_max,
         max(CASE WHEN r.source = f.feed THEN epoch_us(r.arrival_time) END)
             OVER (PARTITION BY f.feed ORDER BY r.seq ROWS UNBOUNDED PRECEDING) AS feed_last
  FROM r, f),
c AS (
  SELECT seq, any_value(source) AS source,
         count(*) FILTER (WHERE feed_last IS NOT NULL AND epoch_us(arrival_time) - feed_last < 5000000) AS active_sources,
         min(feed_max) FILTER (WHERE feed_last IS NOT NULL AND epoch_us(arrival_time) - feed_last < 5000000) - 1 AS candidate
  FROM x GROUP BY seq)
SELECT seq, source, active_sources::INTEGER AS active_sources,
       max(candidate) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) AS watermark_ms
FROM c
