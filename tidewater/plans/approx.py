"""Approximate statistics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import approx
from tidewater.plans.common import distinct_readings


def approx_distinct_gauges_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sensors per event-time hour."""
    return approx.distinct_sensors_per_hour(distinct_readings(spark, data_dir, ["seq", "sensor_id", "ts"]))


def approx_level_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, p90 and p99 level per sensor and day."""
    return approx.level_quantiles(distinct_readings(spark, data_dir, ["seq", "sensor_id", "ts", "vc"]))


def heavy_hitter_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors carrying at least 1% of all readings."""
    return approx.heavy_hitters(distinct_readings(spark, data_dir, ["seq", "sensor_id"]))
