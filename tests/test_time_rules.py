"""Windows, sessions, watermarks and thresholds on small hand-made inputs."""

import datetime as dt

from pyspark.sql import functions as F

from tests.fixtures import READING_SCHEMA, keyed_df, reading_rows
from tidewater.operators import feeds, lateness, sessions, thresholds, windows


def test_tumbling_and_reduce(spark):
    df = keyed_df(spark).dropDuplicates(["seq"])
    out = windows.reduce_window(df, windows.event_time(), "5 seconds").collect()
    got = sorted((r.sensor_id, int(r.window_start.timestamp()), r.ts, r.total_vc) for r in out)
    assert got == [("s1", 0, 4, 46), ("s1", 5, 9, 26), ("s1", 15, 16, 33), ("s2", 0, 2, 20), ("s2", 5, 5, 20)]


def test_sliding_windows(spark):
    df = keyed_df(spark).dropDuplicates(["seq"]).where("sensor_id = 's2'")
    out = windows.windowed(df, windows.event_time(), "10 seconds", windows.count_and_sum(), slide="2 seconds")
    got = sorted((int(r.window_start.timestamp()), r.total_vc) for r in out.collect())
    assert got == [(-6, 20), (-4, 40), (-2, 40), (0, 40), (2, 40), (4, 20)]


def test_sliding_windows_shuffle_readings_not_windows(spark):
    rows = [(i, "ab"[i % 2], i, i) for i in range(3580, 3620)]  # windows on both sides of a full hour
    df = spark.createDataFrame(reading_rows(rows + rows[:5]), READING_SCHEMA).select("seq", "sensor_id", "vc", "arrival_time")
    out = windows.sliding_totals(df, "arrival_time", 10, 2)
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    want = windows.windowed(df.distinct(), F.col("arrival_time"), "10 seconds", windows.count_and_sum(), slide="2 seconds")
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, want.collect()))


def test_sessions_touching_gaps_merge(spark):
    df = keyed_df(spark)
    for rpc in (1, 1_000_000):
        out = sessions.sessions(df, F.col("ts"), F.lit(5), windows.count_and_sum(), rows_per_chunk=rpc)
        got = sorted((r.sensor_id, r.session_start, r.session_end, r.total_vc) for r in out.collect())
        assert got == [("s1", 1, 14, 72), ("s1", 15, 21, 33), ("s2", 2, 10, 40)]


def test_parts_of_sessions_add_up(spark):
    df = keyed_df(spark)
    gaps = spark.createDataFrame([("s1", 5), ("s2", 2)], "sensor_id string, gap int")
    for rpc in (1, 2, 1_000_000):
        out = sessions.sessions(df, F.col("ts"), F.col("gap"), windows.count_and_sum(), rows_per_chunk=rpc,
                                merged=windows.summed_parts(), attributes=gaps)
        got = sorted((r.sensor_id, r.session_start, r.session_end, r.readings, r.total_vc) for r in out.collect())
        assert got == [("s1", 1, 14, 4, 72), ("s1", 15, 21, 2, 33), ("s2", 2, 4, 1, 20), ("s2", 5, 7, 1, 20)]


def test_late_data_statuses(spark):
    # One key, 5 s windows, 3 s delay, 5 s lateness; arrivals in seq order.
    ts = [1, 4, 7, 8, 2, 12, 3, 13, 4, 9]
    df = spark.createDataFrame(reading_rows([(i + 1, "k", t, 1) for i, t in enumerate(ts)]), READING_SCHEMA)
    for rpc in (2, 1_000_000):
        out = lateness.audit(df, 3000, 5000, 5000, rows_per_chunk=rpc).orderBy("seq").collect()
        assert [r.watermark_ms for r in out] == [None, -2001, 999, 3999, 4999, 4999, 8999, 8999, 9999, 9999]
        assert [r.status for r in out] == ["on_time"] * 4 + ["late_accepted", "on_time", "late_accepted",
                                                             "on_time", "too_late", "late_accepted"]
        fired = lateness.firings_with_lateness(lateness.audit(df, 3000, 5000, 5000, rows_per_chunk=rpc))
        got = sorted((int(r.window_start.timestamp()), r.firing, r.readings) for r in fired.collect())
        assert got == [(0, 0, 2), (0, 1, 3), (0, 2, 4), (5, 0, 2), (5, 1, 3), (10, 0, 2)]


def test_monotonic_and_bounded_delays_differ(spark):
    df = spark.createDataFrame(reading_rows([(i + 1, "k", t, 1) for i, t in enumerate([1, 5, 4, 8, 3])]),
                               READING_SCHEMA)
    first = {0: 1}
    mono = lateness.closed_windows(lateness.audit(df, 0, 0)).where("window_start = timestamp'1970-01-01 00:00:00'")
    assert [r.readings for r in mono.collect()] == [first[0]]
    bounded = lateness.closed_windows(lateness.audit(df, 3000, 0)).where(
        "window_start = timestamp'1970-01-01 00:00:00'")
    assert [r.readings for r in bounded.collect()] == [2]


def test_threshold_updates_apply_to_later_readings(spark):
    df = keyed_df(spark)
    updates = spark.createDataFrame([(1, 2, 20), (2, 5, 26), (2, 5, 26)], "update_id BIGINT, seq BIGINT, threshold INT")
    for rpc in (1, 1_000_000):
        got = sorted((r.seq, r.threshold) for r in thresholds.threshold_alerts(df, updates, rows_per_chunk=rpc)
                     .collect())
        assert got == [(1, 0), (2, 0), (4, 20), (8, 26)]
        ranges = sorted(tuple(r) for r in thresholds.validity_ranges(df, updates, rows_per_chunk=rpc).collect())
        assert ranges == [(1, 20, 2, 5, 3), (2, 26, 5, None, 3)]


def test_idle_feed_is_ignored(spark):
    # (n, arrival second): the feed is n % 2, event time n seconds.
    rows = [(1, "even", 2, 0), (2, "odd", 1, 1), (3, "odd", 11, 2), (4, "odd", 13, 7)]
    data = [(seq, None, ts, 0, dt.datetime.fromtimestamp(arr, dt.timezone.utc), src) for seq, src, ts, arr in rows]
    df = spark.createDataFrame(data, READING_SCHEMA)
    out = feeds.idle_aware_progress(df, idle_ms=5000).orderBy("seq").collect()
    assert [r.watermark_ms for r in out] == [1999, 1999, 1999, 12999]
    assert [r.active_sources for r in out] == [1, 2, 2, 1]


def test_feed_progress_over_several_chunks(spark):
    """A feed without readings in some chunks still counts with what it reached before."""
    rows, state, want, mark = [], {}, [], None
    for seq in range(120):
        feed = "quiet" if seq in (3, 70) else f"feed-{seq * seq % 3}"
        ts, arrival = 1000 + seq * 7 % 50 + seq, 1000 + seq // 4
        rows.append((seq, feed, ts, dt.datetime.fromtimestamp(arrival, dt.timezone.utc)))
        state[feed] = (max(ts, state.get(feed, (0, 0))[0]), arrival)
        active = [t for t, a in state.values() if arrival - a < 5]
        mark = max(min(active) * 1000 - 1, mark or 0)
        want.append((seq, feed, len(active), mark))
    df = spark.createDataFrame(rows, "seq long, source string, ts long, arrival_time timestamp")
    for rows_per_chunk in (4, 1000):
        got = feeds.idle_aware_progress(df, idle_ms=5000, rows_per_chunk=rows_per_chunk).collect()
        assert sorted(map(tuple, got)) == want
