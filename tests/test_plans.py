"""Physical plans: pushed-down scans, no Python in built-in jobs, no row-level single partition."""

import os
import re

import pytest

from tidewater.plans import keyed_state, lateness, registry, windowing


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("job", [windowing.daily_sensor_windows, keyed_state.daily_jump_alert_counts,
                                 keyed_state.running_sum_job, lateness.lateness_audit,
                                 registry.feed_silence_gaps, windowing.event_time_sessions])
def test_builtin_jobs_stay_in_the_jvm(spark, small, job):
    p = plan(job(spark, small))
    assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p and "FlatMapGroupsInPandas" not in p


def test_scan_reads_only_needed_columns(spark, small):
    p = plan(windowing.key_by_prefix(spark, small))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", p).group(1)
    assert "arrival_time" not in schema and "source" not in schema


def test_filter_pushed_to_scan(spark, small):
    p = plan(keyed_state.filter_above_threshold(spark, small))
    assert "PushedFilters: [IsNotNull(vc), GreaterThan(vc,0)]" in p


def test_keyed_scan_is_not_single_partition(spark, small):
    df = keyed_state.running_sum_job(spark, small)
    p = df._jdf.queryExecution().executedPlan().toString()
    windows_on_rows = [line for line in p.splitlines() if "Window [" in line]
    assert windows_on_rows and all("_key" in line for line in windows_on_rows)
