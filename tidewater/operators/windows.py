"""Time windows per key: tumbling, sliding and unkeyed, on event or processing time.

Windows are half-open ``[start, end)`` and aligned to the epoch, as Spark's
``window`` function assigns them; empty windows produce no row. Every
aggregate here is built-in and mergeable, so Spark plans a partial aggregate
before the shuffle and a hot sensor sends one row per window and input split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordered import dealt

KEYS = ["sensor_id"]


def processing_time(col: str = "arrival_time") -> Column:
    """Processing time: the arrival timestamp of each reading."""
    return F.col(col)


def event_time(col: str = "ts") -> Column:
    """Event time from epoch seconds."""
    return F.timestamp_seconds(F.col(col))


def windowed(df: DataFrame, time: Column, size: str, aggs: Sequence[Column],
             keys: Sequence[str] = KEYS, slide: str | None = None) -> DataFrame:
    """Aggregate per key and time window; adds ``window_start`` and ``window_end``.

    ``size`` and ``slide`` are Spark duration strings such as ``"5 seconds"``.
    With a slide each row lands in ``size / slide`` windows.
    """
    w = F.window(time, size, slide) if slide else F.window(time, size)
    out = df.groupBy(*keys, w.alias("_w")).agg(*aggs)
    return out.select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                      *[c for c in out.columns if c not in (*keys, "_w")])


def sliding_totals(readings: DataFrame, time: str, size: int, slide: int, keys: Sequence[str] = KEYS) -> DataFrame:
    """Count and sum per key and sliding window of ``size`` seconds; copies of a reading count once.

    The same windows as :func:`windowed` makes, for readings that lie in many windows with few others. Those would be
    shuffled once for each window. Here they go to the stretch of time in which their windows start, or to both
    where the windows start in two, and are spread over windows there.
    """
    stretch, second = 360 * size, F.unix_seconds(time)
    first, last = (F.floor((second - size) / slide) + 1) * slide, F.floor(second / slide) * slide
    stretches = F.array_distinct(F.array(F.floor(first / stretch), F.floor(last / stretch)))
    rows = dealt(readings.withColumn("_stretch", F.explode(stretches)), readings.count(), *keys, "_stretch").distinct()
    # Unlike ``window``, a plain explode lets Spark see that the rows are still dealt by stretch.
    rows = rows.withColumn("_start", F.explode(F.sequence(first, last, F.lit(slide).cast("long"))))
    totals = rows.where(F.floor(F.col("_start") / stretch) == F.col("_stretch")).groupBy(*keys, "_stretch", "_start").agg(*count_and_sum())
    return totals.select(*keys, F.timestamp_seconds("_start").alias("window_start"),
                         F.timestamp_seconds(F.col("_start") + size).alias("window_end"), "readings", "total_vc")


def count_and_sum(value: str = "vc") -> list[Column]:
    """``readings`` and BIGINT ``total_vc``."""
    return [F.count(F.lit(1)).alias("readings"), F.sum(F.col(value).cast("long")).alias("total_vc")]


def summed_parts() -> list[Column]:
    """The :func:`count_and_sum` of a group from those of its parts."""
    return [F.sum(c).alias(c) for c in ("readings", "total_vc")]


def reduce_window(df: DataFrame, time: Column, size: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """Fold a window into one reading: the last-arrived ``ts`` (largest seq) and the summed level."""
    return windowed(df, time, size, [F.max_by("ts", "seq").alias("ts"),
                                      F.sum(F.col("vc").cast("long")).alias("total_vc")], keys)


def window_contents(df: DataFrame, time: Column, size: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """Every reading of the window as ``(seq, ts, vc)`` structs in seq order, with the count.

    This buffers a whole window per key, which the report needs; it is
    bounded by the window length times the sensor's rate.
    """
    contents = F.array_sort(F.collect_list(F.struct("seq", "ts", "vc")))
    return windowed(df, time, size, [F.count(F.lit(1)).alias("readings"), contents.alias("contents")], keys)


def daily_summary(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per key and UTC day of event time: count, total, min, max and last-arrived ts."""
    return windowed(df, event_time(), "1 day", [
        *count_and_sum(), F.min("vc").alias("min_vc"), F.max("vc").alias("max_vc"),
        F.max_by("ts", "seq").alias("last_ts")], keys)


def all_sensors_hourly(df: DataFrame) -> DataFrame:
    """Hourly event-time totals over all sensors: one window stream with no key.

    The distinct-sensor count is planned by Spark as a two-level aggregate
    (hour and sensor, then hour), so no hour's sensor list is collected.
    """
    return windowed(df, event_time(), "1 hour", [
        *count_and_sum(), F.count_distinct("sensor_id").alias("sensors")], keys=[])


def prefix_hourly(df: DataFrame, length: int = 5) -> DataFrame:
    """Hourly totals keyed by a derived expression: the first ``length`` characters of the id."""
    keyed = df.withColumn("prefix", F.substring("sensor_id", 1, length))
    out = windowed(keyed, event_time(), "1 hour", count_and_sum(), keys=["prefix"])
    return out.select("prefix", F.col("window_start").alias("hour_start"), "readings", "total_vc")
