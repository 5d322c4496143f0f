"""Jobs that combine readings with the gauge registry, and feed health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import feeds, registry
from tidewater.plans.common import distinct_readings, gauges, raw_readings


def gauge_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered gauge and day: basin, station, count, mean and peak, readings at alert."""
    return registry.daily_report(distinct_readings(spark, data_dir, ["seq", "sensor_id", "ts", "vc"]),
                                 gauges(spark, data_dir))


def basin_hourly_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly level statistics per basin."""
    return registry.basin_hourly(distinct_readings(spark, data_dir, ["seq", "sensor_id", "ts", "vc"]),
                                 gauges(spark, data_dir))


def orphan_sensor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor ids in the readings that match no registered gauge."""
    df = distinct_readings(spark, data_dir, ["seq", "sensor_id"], keep_null_vc=True)
    return registry.orphan_ids(df, gauges(spark, data_dir))


def sensor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in a gauge's event times longer than three reporting intervals."""
    return registry.reporting_gaps(raw_readings(spark, data_dir), gauges(spark, data_dir))


def feed_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods over 15 minutes in which a feed delivered nothing."""
    return feeds.silence_gaps(raw_readings(spark, data_dir, keep_null_vc=True))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and arrival day: late and future-stamped readings and the worst delay."""
    df = distinct_readings(spark, data_dir, ["seq", "ts", "arrival_time", "source"], keep_null_vc=True)
    return feeds.late_arrivals(df)


def orphan_id_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan sensor ids that are spelling variants of a registered gauge code, with their volume."""
    df = distinct_readings(spark, data_dir, ["seq", "sensor_id"], keep_null_vc=True)
    return registry.orphan_candidates(df, gauges(spark, data_dir))


def basin_alarm_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per basin and hour: gauges reporting and gauges at or above their alert level."""
    return registry.basin_alarm_hours(distinct_readings(spark, data_dir, ["seq", "sensor_id", "ts", "vc"]),
                                      gauges(spark, data_dir))
