"""Per-key running state: hand-worked fixture, chunk boundaries, and a brute-force fold."""

import random

import pytest
from pyspark.sql import functions as F

from tests.fixtures import (EXPECTED_JUMP_SEQS, EXPECTED_MEAN, EXPECTED_SUM, EXPECTED_TOP3, EXPECTED_TTL,
                            EXPECTED_VALUE_COUNT, READING_SCHEMA, keyed_df, reading_rows)
from tidewater.operators import running

CHUNKS = [1, 2, 3, 1_000_000]


@pytest.mark.parametrize("rpc", CHUNKS)
def test_keyed_fixture(spark, rpc):
    df = keyed_df(spark)
    kw = {"rows_per_chunk": rpc}
    assert sorted(r.seq for r in running.jump_alerts(df, **kw).collect()) == EXPECTED_JUMP_SEQS
    assert {r.seq: r.top3 for r in running.running_top_k(df, **kw).collect()} == EXPECTED_TOP3
    assert {r.seq: r.value_count for r in running.value_counts_so_far(df, **kw).collect()} == EXPECTED_VALUE_COUNT
    assert {r.seq: r.running_sum for r in running.running_sum(df, **kw).collect()} == EXPECTED_SUM
    got = {r.seq: r.running_avg for r in running.running_average(df, **kw).collect()}
    assert got == pytest.approx(EXPECTED_MEAN)
    assert {r.seq: r.previous_vc for r in running.previous_value_ttl(df, **kw).collect()} == EXPECTED_TTL
    assert [tuple(r) for r in running.count_windows(df, **kw).collect()] == [("s1", 1, 1, 7, 75)]
    sliding = sorted((r.sensor_id, r.total_vc) for r in running.sliding_count_windows(df, **kw).collect())
    assert sliding == [("s1", 20), ("s1", 72), ("s1", 100), ("s2", 40)]
    counts = sorted(tuple(r) for r in running.record_counter(df, **kw).collect())
    assert counts == [(i, i) for i in range(1, 9)]


def _brute(rows):
    """Per-key fold in plain Python: previous value, running sum, top 3, count of value."""
    state = {}
    out = {}
    for seq, sid, ts, vc in sorted(rows):
        st = state.setdefault(sid, {"prev": 0, "sum": 0, "vals": [], "seen": {}})
        st["seen"][vc] = st["seen"].get(vc, 0) + 1
        st["vals"].append(vc)
        st["sum"] += vc
        out[seq] = (st["prev"], st["sum"], sorted(st["vals"], reverse=True)[:3], st["seen"][vc])
        st["prev"] = vc
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_random_against_brute_force(spark, seed):
    rnd = random.Random(seed)
    keys = ["hot", "a", "b", None, "B", " a"]  # made-up ids, including null and near-duplicates
    rows = []
    for seq in range(1, 400):
        sid = "hot" if rnd.random() < 0.5 else rnd.choice(keys)
        rows.append((seq * 3, sid, 1_000 + seq, rnd.choice([-2147483648, 2147483647, 0, 5, 5, 17, -40])))
    df = spark.createDataFrame(reading_rows(rows) + reading_rows(rows[::7]), READING_SCHEMA)
    expected = _brute(rows)
    for rpc in (7, 50, 1_000_000):
        got_sum = {r.seq: r.running_sum for r in running.running_sum(df, rows_per_chunk=rpc).collect()}
        assert got_sum == {s: v[1] for s, v in expected.items()}
        alerts = {r.seq: r.previous_vc for r in running.jump_alerts(df, rows_per_chunk=rpc).collect()}
        level = {q: vc for q, _, _, vc in rows}
        assert alerts == {s: e[0] for s, e in expected.items() if abs(level[s] - e[0]) > 10}
        top = {r.seq: r.top3 for r in running.running_top_k(df, rows_per_chunk=rpc).collect()}
        assert top == {s: v[2] for s, v in expected.items()}
        counts = {r.seq: r.value_count for r in running.value_counts_so_far(df, rows_per_chunk=rpc).collect()}
        assert counts == {s: v[3] for s, v in expected.items()}


def test_last_five_at_alert(spark):
    df = keyed_df(spark)
    for rpc in (1, 1_000_000):
        got = {r.seq: r.last5 for r in running.last_n_when(df, F.col("vc") >= 20, rows_per_chunk=rpc).collect()}
        assert got == {2: [20], 4: [5, 15, 26], 5: [20, 20], 6: [5, 15, 26, 26], 8: [15, 26, 26, 3, 30]}


@pytest.mark.parametrize("rpc", CHUNKS)
def test_levels_joined_within_the_scan(spark, rpc):
    df = keyed_df(spark)
    levels = spark.createDataFrame([("s1", 20), ("s3", 1)], "sensor_id string, alert_level int")
    got = running.last_n_when(df, F.col("vc") >= F.col("alert_level"), attributes=levels, rows_per_chunk=rpc)
    assert {r.seq: r.last5 for r in got.collect()} == {4: [5, 15, 26], 6: [5, 15, 26, 26], 8: [15, 26, 26, 3, 30]}
    runs = running.runs_at_or_above(df, attributes=levels, rows_per_chunk=rpc)
    assert sorted((r.sensor_id, r.first_seq, r.last_seq, r.readings, r.peak_vc) for r in runs.collect()) == [
        ("s1", 4, 6, 2, 26), ("s1", 8, 8, 1, 30)]


def test_top_k_per_key_ties_by_seq(spark):
    df = keyed_df(spark)
    got = [tuple(r) for r in running.top_k_per_key(df.dropDuplicates(["seq"]), k=3)
           .orderBy("sensor_id", "rank").collect()]
    assert got == [("s1", 1, 30, 8), ("s1", 2, 26, 4), ("s1", 3, 26, 6), ("s2", 1, 20, 2), ("s2", 2, 20, 5)]


def test_global_window_fires_with_all_rows_so_far(spark):
    df = keyed_df(spark)
    for rpc in (1, 1_000_000):
        got = sorted((r.seq, r.running_count, r.running_sum) for r in
                     running.global_window_totals(df, F.col("vc") >= 26, rows_per_chunk=rpc).collect())
        assert got == [(4, 3, 46), (6, 4, 72), (8, 6, 105)]
