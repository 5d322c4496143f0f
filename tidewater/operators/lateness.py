"""Watermarks and late data, evaluated per record so results are repeatable.

The rule, in milliseconds of event time, with ``delay`` and ``lateness`` as
parameters:

* ``wm`` of a reading is the largest event time among readings with a
  smaller ``seq``, over all sensors, minus ``delay``, minus 1; null for the
  first reading (the watermark is assigned before keying, so it is global);
* the reading's window is ``on_time`` if ``wm`` is null or ``wm < end - 1``,
  ``late_accepted`` if ``end - 1 <= wm < end - 1 + lateness``, otherwise
  ``too_late``.

The running maximum over the whole input is a prefix scan over seq ranges
(:class:`~tidewater.operators.ordered.OrderedScan` with no key), so the
input is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.ordered import OrderedScan

GLOBAL_ROWS_PER_CHUNK = 250_000
ON_TIME, LATE_ACCEPTED, TOO_LATE = "on_time", "late_accepted", "too_late"


def window_bounds_ms(event_ms: Column, size_ms: int) -> tuple[Column, Column]:
    start = F.floor(event_ms / size_ms) * size_ms
    return start, start + size_ms


def audit(readings: DataFrame, delay_ms: int = 3000, lateness_ms: int = 5000, window_ms: int = 5000,
          distinct_on: str | None = "seq", rows_per_chunk: int = GLOBAL_ROWS_PER_CHUNK,
          seen_ms: int | None = None) -> DataFrame:
    """Tag each reading with its watermark and window status.

    Adds ``event_ms``, ``window_start_ms``, ``window_end_ms``,
    ``watermark_ms`` and ``status``. ``seen_ms`` is the largest event time
    of earlier input (a previous micro-batch) when the input continues a
    stream.
    """
    d = readings.withColumn("event_ms", F.col("ts").cast("long") * 1000)
    scan = OrderedScan(d, [], ["seq"], distinct_on=distinct_on, rows_per_chunk=rows_per_chunk)
    carry = scan.prior_totals(et=(F.max("event_ms"), "max"))
    rows = scan.attach(carry)
    seen = F.greatest(F.col("prior_et"), F.max("event_ms").over(scan.before()),
                      F.lit(seen_ms).cast("long"))
    start, end = window_bounds_ms(F.col("event_ms"), window_ms)
    wm = F.col("watermark_ms")
    status = (F.when(wm.isNull() | (wm < F.col("window_end_ms") - 1), ON_TIME)
              .when(wm < F.col("window_end_ms") - 1 + lateness_ms, LATE_ACCEPTED)
              .otherwise(TOO_LATE))
    out = (rows.withColumn("watermark_ms", seen - delay_ms - 1)
           .withColumn("window_start_ms", start.cast("long"))
           .withColumn("window_end_ms", end.cast("long"))
           .withColumn("status", status))
    return OrderedScan.finish(out).drop("prior_et")


def _ts(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def closed_windows(tagged: DataFrame) -> DataFrame:
    """Sum on-time readings per sensor and window; late rows are dropped."""
    return (
        tagged.where(F.col("status") == ON_TIME)
        .groupBy("sensor_id", "window_start_ms", "window_end_ms")
        .agg(F.count(F.lit(1)).alias("readings"), F.sum(F.col("vc").cast("long")).alias("total_vc"))
        .select("sensor_id", _ts(F.col("window_start_ms")).alias("window_start"),
                _ts(F.col("window_end_ms")).alias("window_end"), "readings", "total_vc")
    )


def firings_with_lateness(tagged: DataFrame) -> DataFrame:
    """Window results with allowed lateness: one on-time firing, one more per late reading.

    Firing 0 sums a window's on-time readings (if it has any). The ``j``-th
    accepted late reading of a window (seq order) re-emits the window over
    the on-time readings plus late readings up to and including it.
    """
    keys = ["sensor_id", "window_start_ms", "window_end_ms"]
    on_time = (tagged.where(F.col("status") == ON_TIME).groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("_n0"), F.sum(F.col("vc").cast("long")).alias("_s0")))
    w = Window.partitionBy(*keys).orderBy("seq")
    late = (tagged.where(F.col("status") == LATE_ACCEPTED)
            .select(*keys, F.row_number().over(w).alias("firing"),
                    F.sum(F.col("vc").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_s")))
    late = late.withColumn("_k", F.struct(*keys)).drop(*keys)
    base = on_time.withColumn("_k", F.struct(*keys))
    refired = late.join(base, "_k", "left").select(
        *[F.col("_k")[k].alias(k) for k in keys], F.col("firing").cast("int"),
        (F.coalesce(F.col("_n0"), F.lit(0)) + F.col("firing")).cast("long").alias("readings"),
        (F.coalesce(F.col("_s0"), F.lit(0)) + F.col("_s")).alias("total_vc"))
    first = on_time.select(*keys, F.lit(0).alias("firing"), F.col("_n0").alias("readings"),
                           F.col("_s0").alias("total_vc"))
    return first.unionByName(refired).select(
        "sensor_id", _ts(F.col("window_start_ms")).alias("window_start"),
        _ts(F.col("window_end_ms")).alias("window_end"), "firing", "readings", "total_vc")


def periodic_watermark_windows(readings: DataFrame, delay_ms: int = 3000, period_ms: int = 2000,
                               window_ms: int = 5000) -> DataFrame:
    """Windows under a watermark published only every ``period_ms`` of processing time.

    A reading's watermark is the largest event time among readings that
    arrived in earlier periods, minus ``delay_ms`` and 1; it counts if its
    window is still open. The per-period maxima form a small table (one row
    per period of arrival time, however many readings arrive in it); its
    running maximum is joined back on the period.
    """
    d = (readings.withColumn("event_ms", F.col("ts").cast("long") * 1000)
         .withColumn("_period", F.floor(F.unix_millis("arrival_time") / period_ms).cast("long")))
    periods = d.groupBy("_period").agg(F.max("event_ms").alias("_pmax"))
    earlier = Window.orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    marks = periods.select("_period", (F.max("_pmax").over(earlier) - delay_ms - 1).alias("watermark_ms"))
    start, end = window_bounds_ms(F.col("event_ms"), window_ms)
    tagged = (d.join(marks, "_period", "left")
              .withColumn("window_start_ms", start.cast("long")).withColumn("window_end_ms", end.cast("long")))
    counted = F.col("watermark_ms").isNull() | (F.col("watermark_ms") < F.col("window_end_ms") - 1)
    return closed_windows(tagged.withColumn("status", F.when(counted, ON_TIME).otherwise(TOO_LATE)))
