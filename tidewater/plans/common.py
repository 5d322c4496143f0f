"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import configure
from tidewater.sources.tables import readings, table


def prepare(spark: SparkSession) -> SparkSession:
    return configure(spark)


def raw_readings(spark: SparkSession, data_dir: str, keep_null_vc: bool = False) -> DataFrame:
    """Readings that may still hold redeliveries; for operators that de-duplicate on their own shuffle."""
    df = table(prepare(spark), data_dir, "gauge_readings")
    return df if keep_null_vc else df.where(F.col("vc").isNotNull())


def distinct_readings(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
                      keep_null_vc: bool = False) -> DataFrame:
    """Each seq once; rows with a null level skipped unless ``keep_null_vc``."""
    return readings(table(prepare(spark), data_dir, "gauge_readings"), columns, keep_null_vc)


def gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "gauges")
