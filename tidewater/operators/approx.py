"""Approximate statistics with bounded error, all mergeable sketches or partial counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_sensors_per_hour(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null sensors per event-time hour.

    A relative standard deviation of 1% keeps estimates well inside 5%; each
    task ships a fixed-size sketch per hour, whatever the number of sensors.
    """
    hour = F.timestamp_seconds(F.floor(F.col("ts") / 3600) * 3600)
    return readings.groupBy(hour.alias("window_start")).agg(
        F.approx_count_distinct("sensor_id", rsd).alias("approx_sensors"))


def level_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per sensor and UTC day: exact count and approximate p50, p90, p99 of ``vc``.

    ``percentile_approx`` with accuracy ``A`` keeps rank error within
    ``n / A``; 10,000 keeps it under the 1% of ``n`` a daily report needs.
    """
    day = F.timestamp_seconds(F.floor(F.col("ts") / 86400) * 86400)
    q = F.percentile_approx("vc", [0.5, 0.9, 0.99], accuracy)
    out = readings.groupBy("sensor_id", day.alias("day_start")).agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return out.select("sensor_id", "day_start", "readings", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def heavy_hitters(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Sensors (null included) with at least ``share`` of all readings, with their counts.

    Counts are exact: a grouped count combines per split before the shuffle,
    so even a sensor holding a third of the input costs one row per split.
    The total is summed over the per-sensor table (one row per sensor), so
    the readings are read once.
    """
    from pyspark.sql import Window

    counts = readings.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("approx_readings"))
    total = F.sum("approx_readings").over(Window.partitionBy())
    return (counts.withColumn("_total", total)
            .where(F.col("approx_readings") >= F.col("_total") * F.lit(share)).drop("_total"))
