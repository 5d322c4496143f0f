"""Level series and daily figures per sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import forecast, series, validation
from tidewater.plans.common import distinct_readings, gauges, raw_readings
from tidewater.session import job_dir, materialized


def hourly_level_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """An unbroken hourly level series per sensor; hours without readings are interpolated."""
    return series.hourly_series(distinct_readings(spark, data_dir, ["seq", "sensor_id", "ts", "vc"]))


def daily_figure_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late readings changed each sensor's daily figures."""
    return series.restatements(distinct_readings(spark, data_dir, ["seq", "sensor_id", "ts", "vc", "arrival_time"]))


def gauge_level_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each sensor's readings are from the same hour of the day before, to flag drifting ones."""
    return series.forecast_errors(distinct_readings(spark, data_dir, ["seq", "sensor_id", "ts", "vc"]))


def next_day_level_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor's expected level in each hour of the last day, from what had arrived by midnight."""
    return forecast.next_day(distinct_readings(spark, data_dir, ["seq", "sensor_id", "ts", "vc", "arrival_time"]))


def validated_level_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every reading with its status; valid ones are written to ``archive``, the others to ``quarantine`` in ``out_dir``."""
    readings = raw_readings(spark, data_dir, keep_null_vc=True)
    out = out_dir or job_dir(spark, "validated_level_archive")
    rows = materialized(validation.judged(readings, gauges(spark, data_dir)), "judged")
    rows.where("status = 'valid'").write.parquet(f"{out}/archive")
    rows.where("status <> 'valid'").write.parquet(f"{out}/quarantine")
    return spark.read.schema(rows.schema).parquet(f"{out}/archive", f"{out}/quarantine")
