"""Session windows per key with fixed or per-reading gaps.

A reading at time ``t`` with gap ``g`` spans ``[t, t + g)``; spans of one key
that overlap or touch merge into one session. Sessions are found with an
ordered scan in time order: a reading opens a session when its time is past
the largest span end of all earlier readings of its key. The scan is chunked
(:mod:`tidewater.operators.ordered`), so a hot key is not merged in one task
the way a single ``session_window`` aggregate would merge it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordered import DEFAULT_ROWS_PER_CHUNK, OrderedScan

KEYS = ["sensor_id"]


def sessions(df: DataFrame, time: Column, gap: Column, aggs: Sequence[Column],
             keys: Sequence[str] = KEYS, distinct_on: str | None = "seq",
             rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK, merged: Sequence[Column] | None = None,
             attributes: DataFrame | None = None) -> DataFrame:
    """One row per session: ``keys``, ``session_start``, ``session_end`` and ``aggs``.

    ``time`` and ``gap`` are numeric Columns in the same unit (seconds or
    microseconds); ``session_start`` is the smallest time and
    ``session_end`` the largest span end, both in that unit.

    ``gap`` may use columns of ``attributes``, which holds ``keys`` and what is known about each. ``merged`` puts
    the ``aggs`` of parts of a session together, under the same names. With it, readings are aggregated before
    they are shuffled once more, over more tasks the more there are.
    """
    scan = OrderedScan(df.withColumn("_t", time.cast("long")), keys, ["_t", "seq"], position="_t",
                       distinct_on=distinct_on, rows_per_chunk=rows_per_chunk)
    rows = scan.rows if attributes is None else scan.described(attributes)
    rows = rows.withColumn("_end", (time + gap).cast("long"))
    ends = scan.prior_totals(rows=rows, end=(F.max("_end"), "max"))
    rows = scan.attach(ends, rows)
    prev_end = F.greatest(F.col("prior_end"), F.max("_end").over(scan.before()))
    rows = rows.withColumn("_open", prev_end.isNull() | (F.col("_t") > prev_end)).drop("prior_end")
    starts = scan.prior_totals(rows=rows, start=(F.max(F.when(F.col("_open"), F.col("_t"))), "max"))
    rows = scan.attach(starts, rows)
    start = F.greatest(F.col("prior_start"), F.max(F.when(F.col("_open"), F.col("_t"))).over(scan.running()))
    rows, groups, aggs = rows.withColumn("session_start", start), [*keys, "session_start"], [F.max("_end").alias("session_end"), *aggs]
    if merged is None:
        return rows.groupBy(*groups).agg(*aggs)
    return scan.grouped(rows, groups, aggs, [F.max("session_end").alias("session_end"), *merged])
