"""Dynamic threshold jobs: a global threshold from an update stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import thresholds
from tidewater.plans.common import prepare, raw_readings
from tidewater.session import job_dir
from tidewater.sources.tables import table
from tidewater.streaming.keyed import threshold_alert_stream, update_stream
from tidewater.streaming.runner import BATCH_COL, finish


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    r = raw_readings(spark, data_dir).select("seq", "sensor_id", "vc")
    u = table(spark, data_dir, "threshold_updates").select("update_id", "seq", "threshold")
    return r, u


def threshold_alert_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings strictly above the latest threshold issued before them.

    Threshold updates and readings are read as two streams: updates land in
    a table, and each readings micro-batch applies the updates that arrived
    before its readings (the as-of scan of
    :func:`tidewater.operators.thresholds.threshold_alerts`).
    """
    spark = prepare(spark)
    out = out_dir or job_dir(spark, "threshold_alert_job")
    base = data_dir.rstrip("/")
    finish(update_stream(spark, f"{base}/threshold_updates.parquet", out))
    finish(threshold_alert_stream(spark, f"{base}/gauge_readings.parquet", out))
    return spark.read.parquet(f"{out}/alerts").drop(BATCH_COL)


def threshold_validity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per threshold update: the seq range it governs and how many readings fall there."""
    return thresholds.validity_ranges(*_inputs(spark, data_dir))
