WITH s AS (SELECT DISTINCT seq FROM gauge_readings)
SELECT seq, row_number() OVER (ORDER BY seq) AS running_count FROM s
