"""Approximate jobs checked against exact answers computed in DuckDB."""

import math
import os

import pytest

from tests.compare import duck
from tidewater.plans import approx

READINGS = "(SELECT DISTINCT seq, sensor_id, ts, vc FROM gauge_readings WHERE vc IS NOT NULL)"


@pytest.fixture(scope="module")
def folder(data_root):
    path = os.path.join(data_root, "sf0.01")
    return path, duck(path)


def test_distinct_sensors_within_five_percent(spark, folder):
    path, con = folder
    exact = dict(con.execute(f"SELECT (ts // 3600) * 3600, count(DISTINCT sensor_id) FROM {READINGS} "
                             "GROUP BY 1").fetchall())
    got = {int(r.window_start.timestamp()): r.approx_sensors
           for r in approx.approx_distinct_gauges_per_hour(spark, path).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_quantiles_within_rank_tolerance(spark, folder):
    path, con = folder
    groups = {}
    for sid, day, vals in con.execute(f"SELECT sensor_id, ts // 86400, list(vc ORDER BY vc) FROM {READINGS} "
                                      "GROUP BY 1, 2").fetchall():
        groups[(sid, day * 86400)] = vals
    rows = approx.approx_level_quantiles(spark, path).collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = groups[(r.sensor_id, int(r.day_start.timestamp()))]
        n = len(vals)
        assert r.readings == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = vals.index(est) + 1
            hi = n - vals[::-1].index(est)
            tol = max(1, 0.01 * n)
            assert lo - tol <= target <= hi + tol


def test_heavy_hitters_bounds(spark, folder):
    path, con = folder
    counts = dict(con.execute(f"SELECT sensor_id, count(*) FROM {READINGS} GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r.sensor_id: r.approx_readings for r in approx.heavy_hitter_sensors(spark, path).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[s] >= 0.009 * total and abs(c - counts[s]) <= 0.001 * total for s, c in got.items())
