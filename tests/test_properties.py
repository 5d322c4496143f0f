"""Property: per-key scans equal a plain Python fold, whatever the chunking and input partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.fixtures import READING_SCHEMA, reading_rows
from tidewater.operators import running, sessions, windows

# Made-up readings: a few ids (null included), arbitrary 32-bit levels, unique seqs.
rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None, "A"]), st.integers(0, 50), st.integers(-2**31, 2**31 - 1)),
    min_size=1, max_size=40,
)


def fold(rows):
    prev, total, out = {}, {}, {}
    for seq, sid, ts, vc in rows:
        total[sid] = total.get(sid, 0) + vc
        out[seq] = (prev.get(sid, 0), total[sid])
        prev[sid] = vc
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows_strategy, st.sampled_from([1, 2, 5, 1_000_000]), st.integers(1, 6))
def test_running_state_matches_fold(spark, raw, rows_per_chunk, parts):
    rows = [(i + 1, sid, ts, vc) for i, (sid, ts, vc) in enumerate(raw)]
    df = spark.createDataFrame(reading_rows(rows), READING_SCHEMA).repartition(parts)
    expected = fold(rows)
    sums = {r.seq: r.running_sum for r in running.running_sum(df, rows_per_chunk=rows_per_chunk).collect()}
    assert sums == {s: v[1] for s, v in expected.items()}
    alerts = {r.seq: r.previous_vc for r in running.jump_alerts(df, rows_per_chunk=rows_per_chunk).collect()}
    levels = {s: vc for s, _, _, vc in rows}
    assert alerts == {s: v[0] for s, v in expected.items() if abs(levels[s] - v[0]) > 10}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows_strategy, st.sampled_from([1, 3, 1_000_000]))
def test_sessions_match_gap_rule(spark, raw, rows_per_chunk):
    rows = [(i + 1, sid, ts, vc) for i, (sid, ts, vc) in enumerate(raw)]
    df = spark.createDataFrame(reading_rows(rows), READING_SCHEMA)
    gap = 5
    expected = []
    for sid in {r[1] for r in rows}:
        mine = sorted((ts, seq, vc) for seq, s, ts, vc in rows if s == sid)
        start, end, n, total = None, None, 0, 0
        for ts, _, vc in mine:
            if start is not None and ts > end:
                expected.append((sid, start, end, n, total))
                start, n, total = None, 0, 0
            if start is None:
                start, end = ts, ts + gap
            end = max(end, ts + gap)
            n, total = n + 1, total + vc
        expected.append((sid, start, end, n, total))
    out = sessions.sessions(df, df.ts, df.ts * 0 + gap, windows.count_and_sum(), rows_per_chunk=rows_per_chunk)
    got = [(r.sensor_id, r.session_start, r.session_end, r.readings, r.total_vc) for r in out.collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
