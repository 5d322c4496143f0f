"""Watermark and late-data jobs: 5 s event-time windows under a global watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import lateness
from tidewater.plans.common import prepare, raw_readings
from tidewater.session import job_dir
from tidewater.streaming.keyed import readings_stream
from tidewater.streaming.lateness import close_all_windows, lateness_stream, tagged_rows
from tidewater.streaming.lateness import too_late_rows as stream_too_late
from tidewater.streaming.runner import finish


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_readings(spark, data_dir).select("seq", "sensor_id", "ts", "vc", "arrival_time")


def lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the watermark it met and its window's status (3 s delay, 5 s lateness)."""
    tagged = lateness.audit(_raw(spark, data_dir), delay_ms=3000, lateness_ms=5000)
    return tagged.select("seq", "sensor_id", "ts", F.timestamp_millis("window_start_ms").alias("window_start"),
                         "watermark_ms", "status")


def _stream(spark: SparkSession, data_dir: str, name: str, out_dir: str | None, delay_ms: int,
            lateness_ms: int, emit_windows: bool) -> str:
    """Run the exact-watermark stream over the readings table; returns its output folder."""
    spark = prepare(spark)
    out = out_dir or job_dir(spark, name)
    rows = readings_stream(spark, f"{data_dir.rstrip('/')}/gauge_readings.parquet").select(
        "seq", "sensor_id", "ts", "vc")
    finish(lateness_stream(spark, rows, out, delay_ms, lateness_ms, emit_windows=emit_windows))
    return out


def too_late_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings that arrived after their window's allowed lateness expired, from the side-output table."""
    out = _stream(spark, data_dir, "too_late_rows", out_dir, 3000, 5000, emit_windows=False)
    return stream_too_late(spark, out).select("seq", "sensor_id", "ts", "vc", "watermark_ms")


def watermark_monotonic_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Windows under a zero-delay watermark; readings for closed windows are dropped.

    A stream: each window is emitted once, by the micro-batch whose
    watermark passes its end, and the rest at end of input.
    """
    out = _stream(spark, data_dir, "watermark_monotonic_job", out_dir, 0, 0, emit_windows=True)
    return close_all_windows(spark, out, delay_ms=0)


def watermark_bounded_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Windows that wait 3 s of event time for out-of-order readings (a stream, as above)."""
    out = _stream(spark, data_dir, "watermark_bounded_job", out_dir, 3000, 0, emit_windows=True)
    return close_all_windows(spark, out, delay_ms=3000)


def watermark_periodic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """As the bounded windows, with progress published every 2 s of processing time."""
    return lateness.periodic_watermark_windows(_raw(spark, data_dir).distinct(),
                                               delay_ms=3000, period_ms=2000)


def allowed_lateness_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Windows that fire on time and re-fire for each reading up to 5 s late.

    A stream tags readings and diverts too-late ones to the side-output
    table; at end of input every window is closed and its firings built from
    the tagged rows.
    """
    out = _stream(spark, data_dir, "allowed_lateness_job", out_dir, 3000, 5000, emit_windows=False)
    return lateness.firings_with_lateness(tagged_rows(spark, out))


def idle_source_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time progress across feeds, ignoring feeds silent for 5 s of processing time."""
    from tidewater.operators.feeds import idle_aware_progress
    from tidewater.session import ship_package

    ship_package(spark)
    df = raw_readings(spark, data_dir, keep_null_vc=True).select("seq", "source", "ts", "arrival_time")
    return idle_aware_progress(df, idle_ms=5000)
