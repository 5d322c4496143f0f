"""Level forecasts from each sensor's own tide."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.validation import FAULT

#: Seconds between two high waters of the moon's tide.
TIDE = 44_714.16
#: Readings that speak for a sensor without a tide, so that few readings don't make a large one.
PRIOR = 3.0


def next_day(readings: DataFrame, day: dt.date | None = None) -> DataFrame:
    """``sensor_id, hour_start, forecast`` for the 24 hours of ``day``, from what arrived before it began.

    Fits a mean level and a wave of the tide's length to each sensor by least squares. Levels outside the
    middle nine tenths of a sensor's readings count as the nearest level inside, so single jumps hardly matter. All sums
    are taken before the shuffle. ``day`` is a UTC day, by default that of the latest arrival; a sensor without
    earlier levels has no forecast. Expects each reading once.
    """
    if day is None:
        latest = readings.agg(F.unix_seconds(F.max("arrival_time"))).first()[0]
        start = (latest or 0) // 86400 * 86400
    else:
        start = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())
    known = readings.where(F.col("vc").isNotNull() & (F.col("vc") != FAULT) & (F.col("arrival_time") < F.timestamp_seconds(F.lit(start))))
    known = known.groupBy("sensor_id", "ts", "vc").agg(F.count("*").alias("n"))
    limits = known.groupBy(F.col("sensor_id").alias("id")).agg(F.percentile_approx("vc", [0.05, 0.95], 1000).alias("limits"))
    known = known.join(limits, F.col("sensor_id").eqNullSafe(F.col("id")))
    turn = 2 * math.pi / TIDE
    known = known.select(
        "sensor_id", "n", F.cos((F.col("ts") - start) * turn).alias("c"), F.sin((F.col("ts") - start) * turn).alias("s"),
        F.greatest(F.least("vc", F.col("limits")[1]), F.col("limits")[0]).cast("double").alias("y"))
    pairs = ("cc", "ss", "cs", "cy", "sy")
    sums = known.groupBy("sensor_id").agg(
        F.sum("n").alias("n"), *[(F.sum(F.col(v) * F.col("n")) / F.sum("n")).alias(v) for v in "csy"],
        *[F.sum(F.col(a) * F.col(b) * F.col("n")).alias(a + b) for a, b in pairs])
    cc, ss, cs, cy, sy = (F.col(a + b) - F.col("n") * F.col(a) * F.col(b) + (PRIOR if a == b else 0) for a, b in pairs)
    whole = cc * ss - cs * cs
    fitted = sums.select("sensor_id", "c", "s", "y", ((ss * cy - cs * sy) / whole).alias("a"), ((cc * sy - cs * cy) / whole).alias("b"))
    hours = fitted.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    middle = (F.col("hour") * 3600 + 1800) * turn
    wave = F.col("a") * (F.cos(middle) - F.col("c")) + F.col("b") * (F.sin(middle) - F.col("s"))
    return hours.select("sensor_id", F.timestamp_seconds(F.col("hour") * 3600 + start).alias("hour_start"), (F.col("y") + wave).alias("forecast"))
