"""Hourly and daily level series: gap filling, restated figures and errors of a simple forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordered import DEFAULT_ROWS_PER_CHUNK, OrderedScan, previous_value
from tidewater.sources.tables import day_start

#: Hours that one row of a filled gap stands for before it is cut into single ones.
_STRIDE = 1000


def _hours(readings: DataFrame) -> DataFrame:
    """``readings`` with ``hour``, the hours since 1970 in UTC."""
    return readings.withColumn("hour", F.floor(F.col("ts") / 3600))


def hourly_series(readings: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """``sensor_id, hour_start, readings, level`` for every hour between a sensor's first and last reading.

    ``level`` is the mean of the hour; in hours without readings (``readings`` is 0) it lies on the line between the
    nearest hours that have some. Expects ``sensor_id, ts, vc`` without missing levels.
    """
    known = _hours(readings).groupBy("sensor_id", "hour").agg(F.count("*").alias("readings"), F.avg("vc").alias("level"))
    scan = OrderedScan(known, ["sensor_id"], ["hour"], rows_per_chunk=rows_per_chunk)
    rows = scan.attach(scan.prior_rows(1, ["hour", "level"]))
    rows = rows.withColumns({"from_hour": previous_value(scan, rows, "hour"), "from_level": previous_value(scan, rows, "level")})
    # Each hour brings the gap before it. Long gaps are cut twice, so that no row holds a long list.
    start = F.coalesce(F.col("from_hour") + 1, F.col("hour"))
    rows = rows.withColumn("part", F.explode(F.sequence(start, F.col("hour"), F.lit(_STRIDE))))
    rows = rows.withColumn("at", F.explode(F.sequence("part", F.least(F.col("part") + (_STRIDE - 1), F.col("hour")))))
    share = (F.col("at") - F.col("from_hour")) / (F.col("hour") - F.col("from_hour"))
    measured = F.col("at") == F.col("hour")
    return rows.select(
        "sensor_id", F.timestamp_seconds(F.col("at") * 3600).alias("hour_start"),
        F.when(measured, F.col("readings")).otherwise(0).alias("readings"),
        F.when(measured, F.col("level")).otherwise(F.col("from_level") + (F.col("level") - F.col("from_level")) * share).alias("level"))


def restatements(readings: DataFrame) -> DataFrame:
    """Daily figures as known at midnight and with all readings, for days that got readings later.

    One row per sensor and UTC day: ``first_readings, first_avg_vc, first_max_vc`` leave out what arrived after the day
    had ended (0 and nulls if that is everything), ``final_*`` don't. Expects ``sensor_id, ts, vc, arrival_time``.
    """
    on_time = F.col("arrival_time") < F.col("day_start") + F.expr("interval 1 day")
    figures = [
        f(F.when(on_time, F.col("vc")) if part == "first" else F.col("vc")).alias(f"{part}_{name}")
        for part in ("first", "final") for name, f in (("readings", F.count), ("avg_vc", F.avg), ("max_vc", F.max))]
    days = readings.withColumn("day_start", day_start("ts")).groupBy("sensor_id", "day_start").agg(*figures)
    return days.where("final_readings > first_readings")


def forecast_errors(readings: DataFrame) -> DataFrame:
    """How far the readings of a day are from the mean level in the same hour of the day before.

    One row per sensor and UTC day with anything to compare: ``compared`` readings, their ``avg_vc``, the
    ``avg_forecast`` and the ``mean_abs_error``. Expects ``sensor_id, ts, vc`` without missing levels.
    """
    # Equal levels of an hour have the same error, so they are counted before anything is joined.
    levels = _hours(readings).groupBy("sensor_id", "hour", "vc").agg(F.count("*").alias("n"))
    total = F.sum(F.col("vc").cast("long") * F.col("n"))
    means = levels.groupBy(F.col("sensor_id").alias("id"), (F.col("hour") + 24).alias("next")).agg((total / F.sum("n")).alias("forecast"))
    compared = levels.join(means, F.col("sensor_id").eqNullSafe(F.col("id")) & (F.col("hour") == F.col("next")))
    count = F.sum("n")
    return compared.groupBy("sensor_id", F.timestamp_seconds(F.floor(F.col("hour") / 24) * 86400).alias("day_start")).agg(
        count.alias("compared"), (total / count).alias("avg_vc"),
        (F.sum(F.col("forecast") * F.col("n")) / count).alias("avg_forecast"),
        (F.sum(F.abs(F.col("vc") - F.col("forecast")) * F.col("n")) / count).alias("mean_abs_error"))
