"""Window jobs: tumbling, sliding, session and count windows over readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.formatting import window_report_line
from tidewater.operators import running, sessions, windows
from tidewater.operators.registry import attributes
from tidewater.plans.common import distinct_readings, gauges, prepare, raw_readings
from tidewater.session import job_dir
from tidewater.streaming import closing
from tidewater.streaming.runner import finish

COLS = ["seq", "sensor_id", "ts", "vc", "arrival_time"]


def daily_sensor_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and event-time day: count, total, min, max and last-arrived ts."""
    return windows.daily_summary(distinct_readings(spark, data_dir, ["seq", "sensor_id", "ts", "vc"]))


def _closed_windows(spark: SparkSession, data_dir: str, name: str, out_dir: str | None) -> DataFrame:
    spark = prepare(spark)
    out = out_dir or job_dir(spark, name)
    finish(closing.window_stream(spark, f"{data_dir}/gauge_readings.parquet", out))
    return closing.all_windows(spark, out)


def window_reduce_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """5 s processing-time windows, emitted as they close, folded to the last-arrived ts and the summed level."""
    return _closed_windows(spark, data_dir, "window_reduce", out_dir).select(*closing.WINDOW, "ts", "total_vc")


def window_aggregate_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """5 s processing-time window sums, emitted as they close, as decimal text."""
    windows = _closed_windows(spark, data_dir, "window_aggregate", out_dir)
    return windows.select(*closing.WINDOW, F.col("total_vc").cast("string").alias("total"))


def window_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """5 s processing-time windows with bounds, true reading count and summed level."""
    df = distinct_readings(spark, data_dir, COLS)
    return windows.windowed(df, windows.processing_time(), "5 seconds", windows.count_and_sum())


def window_contents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """5 s processing-time windows with every reading in arrival order."""
    df = distinct_readings(spark, data_dir, COLS)
    return windows.window_contents(df, windows.processing_time(), "5 seconds")


def format_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-line text report of each 5 s processing-time window."""
    return window_contents_job(spark, data_dir).select("sensor_id", "window_start",
                                                       window_report_line().alias("line"))


def sliding_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 s processing-time windows starting every 2 s."""
    readings = raw_readings(spark, data_dir).select("seq", "sensor_id", "vc", "arrival_time")
    return windows.sliding_totals(readings, "arrival_time", 10, 2)


def window_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly event-time totals over all sensors, with no key."""
    return windows.all_sensors_hourly(distinct_readings(spark, data_dir, ["seq", "sensor_id", "ts", "vc"]))


def key_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals per five-character sensor-id prefix."""
    return windows.prefix_hourly(distinct_readings(spark, data_dir, ["seq", "sensor_id", "ts", "vc"]))


def session_fixed_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing-time sessions split by more than 5 s without a reading."""
    df = raw_readings(spark, data_dir).select(*COLS)
    out = sessions.sessions(df, F.unix_micros("arrival_time"), F.lit(5_000_000),
                            windows.count_and_sum(), merged=windows.summed_parts())
    return out.select("sensor_id", F.timestamp_micros("session_start").alias("session_start"),
                      F.timestamp_micros("session_end").alias("session_end"), "readings", "total_vc")


def event_time_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time activity periods broken by six hours without readings."""
    df = raw_readings(spark, data_dir).select("seq", "sensor_id", "ts", "vc")
    out = sessions.sessions(df, F.col("ts"), F.lit(21_600), windows.count_and_sum(), merged=windows.summed_parts())
    return out.select("sensor_id", "session_start", "session_end", "readings", "total_vc")


def session_dynamic_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time sessions whose gap is three times the gauge's reporting interval (900 s if unknown)."""
    df = raw_readings(spark, data_dir).select("seq", "sensor_id", "ts", "vc")
    gap = F.coalesce(F.col("report_interval_s").cast("long") * 3, F.lit(900))
    out = sessions.sessions(df, F.col("ts"), gap, windows.count_and_sum(), merged=windows.summed_parts(),
                            attributes=attributes(gauges(spark, data_dir), "report_interval_s"))
    return out.select("sensor_id", "session_start", "session_end", "readings", "total_vc")


def count_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fifth reading of a sensor fires with the sum of those five."""
    return running.count_windows(raw_readings(spark, data_dir).select("seq", "sensor_id", "vc"))


def count_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """On every second reading of a sensor, the sum of the last five at most."""
    return running.sliding_count_windows(raw_readings(spark, data_dir).select("seq", "sensor_id", "vc"))
