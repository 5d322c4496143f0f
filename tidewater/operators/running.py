"""Per-key running state in arrival order: the keyed state jobs as batch scans.

Each function emits what a keyed stateful operator emits once per reading
(value, list, map, reducing and aggregating state), computed with
:class:`~tidewater.operators.ordered.OrderedScan` so that a hot sensor is
split across tasks. Inputs are readings that may still hold redeliveries;
``distinct_on`` (default ``seq``) removes them on the scan's own shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.ordered import (
    CHUNK, DEFAULT_ROWS_PER_CHUNK, KEY, PRIOR_ROWS, WHOLE, OrderedScan, previous_value,
)

KEYS = ["sensor_id"]


def _scan(df: DataFrame, keys: Sequence[str], distinct_on: str | None,
          rows_per_chunk: int, order: Sequence[str] = ("seq",), position: str | Column | None = None,
          ) -> OrderedScan:
    return OrderedScan(df, keys, order, position=position, distinct_on=distinct_on,
                       rows_per_chunk=rows_per_chunk)


def with_running_totals(df: DataFrame, keys: Sequence[str] = KEYS, value: str = "vc",
                        distinct_on: str | None = "seq",
                        rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Add ``running_sum`` (BIGINT) and ``running_count`` per key in seq order.

    The reducing-state and aggregating-state jobs both fold ``(sum, count)``;
    sums are 64-bit so a long history never wraps.
    """
    scan = _scan(df, keys, distinct_on, rows_per_chunk)
    v = F.col(value).cast("long")
    carry = scan.prior_totals(sum=(F.sum(v), "sum"), n=(F.count(F.lit(1)), "sum"))
    rows = scan.attach(carry)
    return OrderedScan.finish(
        rows.withColumn("running_sum", F.coalesce(F.col("prior_sum"), F.lit(0)) + F.sum(v).over(scan.running()))
        .withColumn("running_count", F.coalesce(F.col("prior_n"), F.lit(0)) + F.row_number().over(scan.window()))
        .drop("prior_sum", "prior_n")
    )


def running_sum(readings: DataFrame, **kw) -> DataFrame:
    """Cumulative BIGINT sum of ``vc`` per sensor after each reading."""
    return with_running_totals(readings, **kw).select("seq", "sensor_id", "vc", "running_sum")


def running_average(readings: DataFrame, **kw) -> DataFrame:
    """Cumulative mean of ``vc`` per sensor after each reading, as a double."""
    return with_running_totals(readings, **kw).select(
        "seq", "sensor_id", "vc",
        (F.col("running_sum").cast("double") / F.col("running_count")).alias("running_avg"))


def record_counter(readings: DataFrame, distinct_on: str | None = "seq", start: int = 0,
                   rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Number every row in global seq order: 1, 2, 3, ... over all keys.

    Unkeyed operator state becomes a scan over seq ranges: the per-chunk
    counts are summed over earlier chunks and added to the row number inside
    the chunk. ``start`` continues a count restored after a restart.
    """
    scan = _scan(readings.select("seq"), [], distinct_on, rows_per_chunk)
    carry = scan.prior_totals(n=(F.count(F.lit(1)), "sum"))
    rows = scan.attach(carry)
    count = F.lit(start) + F.coalesce(F.col("prior_n"), F.lit(0)) + F.row_number().over(scan.window())
    return rows.select("seq", count.cast("long").alias("running_count"))


def value_counts_so_far(readings: DataFrame, distinct_on: str | None = "seq",
                        rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """After each reading, how often its sensor has seen this exact level.

    The map state's changed entry: a running count per ``(sensor_id, vc)``.
    """
    scan = _scan(readings, ["sensor_id", "vc"], distinct_on, rows_per_chunk)
    carry = scan.prior_totals(n=(F.count(F.lit(1)), "sum"))
    rows = scan.attach(carry)
    count = F.coalesce(F.col("prior_n"), F.lit(0)) + F.row_number().over(scan.window())
    return rows.select("seq", "sensor_id", "vc", count.cast("long").alias("value_count"))


def value_histogram(readings: DataFrame) -> DataFrame:
    """Final count of each distinct level per sensor (the map state at the end).

    A plain two-phase aggregate: partial counts before the shuffle mean a hot
    sensor sends one row per level and input split.
    """
    return readings.groupBy("sensor_id", "vc").agg(F.count(F.lit(1)).alias("occurrences"))


def with_previous(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = KEYS,
                  order: Sequence[str] = ("seq",), position: str | Column | None = None,
                  distinct_on: str | None = "seq", n: int = 1,
                  rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> tuple[OrderedScan, DataFrame]:
    """Rows with the last ``n`` earlier rows of their key attached.

    Returns the scan and its rows carrying ``PRIOR_ROWS``; use
    :func:`~tidewater.operators.ordered.previous_value` on them.
    """
    scan = _scan(df, keys, distinct_on, rows_per_chunk, order=order, position=position)
    carry = scan.prior_rows(n, columns)
    return scan, scan.attach(carry)


def jump_alerts(readings: DataFrame, limit: int = 10, initial: int = 0, **kw) -> DataFrame:
    """Readings whose level differs from the sensor's previous one by more than ``limit``.

    The previous value starts at ``initial`` (0), so a first reading above the
    limit alerts; every reading updates it. The difference is taken in 64 bits.
    Adds ``previous_vc`` and ``jump``.
    """
    scan, rows = with_previous(readings, ["vc"], **kw)
    prev = F.coalesce(previous_value(scan, rows, "vc"), F.lit(initial)).cast("int")
    jump = F.abs(F.col("vc").cast("long") - F.col("previous_vc").cast("long"))
    out = rows.withColumn("previous_vc", prev).withColumn("jump", jump)
    return OrderedScan.finish(out.where(F.col("jump") > limit))


def daily_jump_counts(alerts: DataFrame) -> DataFrame:
    """Alerts per sensor and UTC day of the alerting reading, with the largest jump."""
    day = F.timestamp_seconds(F.floor(F.col("ts") / 86400) * 86400)
    return alerts.groupBy("sensor_id", day.alias("day_start")).agg(
        F.count(F.lit(1)).alias("alerts"), F.max("jump").cast("long").alias("max_jump"))


def previous_value_ttl(readings: DataFrame, ttl_seconds: float = 5.0, time: str = "arrival_time",
                       **kw) -> DataFrame:
    """The sensor's previous level, unless it was written ``ttl_seconds`` or more ago.

    Each reading stores its level stamped with its processing time; a stored
    value older than the TTL (exactly the TTL included) reads as null.
    """
    scan, rows = with_previous(readings, ["vc", time], **kw)
    prev_vc = previous_value(scan, rows, "vc")
    prev_t = previous_value(scan, rows, time)
    fresh = F.col(time) < prev_t + F.make_dt_interval(secs=F.lit(ttl_seconds))
    out = rows.withColumn("previous_vc", F.when(fresh, prev_vc).cast("int"))
    return OrderedScan.finish(out).select("seq", "sensor_id", "vc", "previous_vc")


def last_n_when(readings: DataFrame, fire: Column, n: int = 5, value: str = "vc",
                attributes: DataFrame | None = None, keys: Sequence[str] = KEYS, **kw) -> DataFrame:
    """At each reading where ``fire`` holds, the key's last ``n`` values up to it.

    A never-ending count window of size ``n`` with a trigger: rows of ``n``
    most recent values in seq order (fewer at the start of a key), as
    ``last<n>``. ``fire`` may use any column of ``readings`` and of ``attributes``, which
    holds ``keys`` and what is known about each.
    """
    if n == 1:
        known = readings if attributes is None else readings.join(attributes, list(keys), "left")
        return known.where(fire).withColumn(f"last{n}", F.array(F.col(value)))
    scan, rows = with_previous(readings, [value], keys=keys, n=n - 1, **kw)
    if attributes is not None:
        rows = scan.described(attributes, rows)
    recent = F.collect_list(value).over(scan.window().rowsBetween(-(n - 1), 0))
    merged = F.concat(F.transform(F.col(PRIOR_ROWS), lambda s: s[value]), recent)
    last = F.slice(merged, F.greatest(F.size(merged) - n + 1, F.lit(1)), n)
    out = rows.withColumns({f"last{n}": last, "_fire": fire})
    return OrderedScan.finish(out.where(F.col("_fire"))).drop("_fire")


def count_windows(readings: DataFrame, size: int = 5, keys: Sequence[str] = KEYS,
                  distinct_on: str | None = "seq",
                  rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Tumbling count windows: every ``size`` readings of a key in seq order.

    Positions come from a running count; window ``w`` holds positions
    ``size*(w-1)+1 .. size*w``. A short final window never fires.
    """
    scan = _scan(readings, keys, distinct_on, rows_per_chunk)
    carry = scan.prior_totals(n=(F.count(F.lit(1)), "sum"))
    pos = F.coalesce(F.col("prior_n"), F.lit(0)) + F.row_number().over(scan.window())
    numbered = scan.attach(carry).withColumn("_p", pos).withColumn(
        "window_no", F.floor((F.col("_p") - 1) / size).cast("long") + 1)
    grouped = scan.grouped(
        numbered, [*keys, "window_no"],
        [F.count(F.lit(1)).alias("_n"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
         F.sum(F.col("vc").cast("long")).alias("total_vc")],
        [F.sum("_n").alias("_n"), F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"),
         F.sum("total_vc").alias("total_vc")])
    return grouped.where(F.col("_n") == size).drop("_n")


def sliding_count_windows(readings: DataFrame, size: int = 5, slide: int = 2,
                          keys: Sequence[str] = KEYS, **kw) -> DataFrame:
    """Sliding count windows: at every ``slide``-th reading, the last ``size`` at most.

    Emits at positions ``p`` divisible by ``slide`` one row over positions
    ``max(1, p - size + 1) .. p`` (sizes 2, 4, 5, 5, ... for 5 and 2).
    """
    scan, rows = with_previous(readings, ["vc"], keys=keys, n=size - 1, **kw)
    carry = scan.prior_totals(rows=rows, n=(F.count(F.lit(1)), "sum"))
    rows = scan.attach(carry, rows)
    pos = F.coalesce(F.col("prior_n"), F.lit(0)) + F.row_number().over(scan.window())
    recent = F.collect_list(F.col("vc").cast("long")).over(scan.window().rowsBetween(-(size - 1), 0))
    merged = F.concat(F.transform(F.col(PRIOR_ROWS), lambda s: s["vc"].cast("long")), recent)
    last = F.slice(merged, F.greatest(F.size(merged) - size + 1, F.lit(1)), size)
    out = rows.withColumn("_p", pos).withColumn("_last", last)
    out = out.where(F.col("_p") % slide == 0)
    return OrderedScan.finish(out).select(
        *keys, "seq", F.size("_last").cast("long").alias("readings"),
        F.aggregate("_last", F.lit(0).cast("long"), lambda a, x: a + x).alias("total_vc"))


def runs_at_or_above(readings: DataFrame, level: str = "alert_level", keys: Sequence[str] = KEYS,
                     distinct_on: str | None = "seq", rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                     attributes: DataFrame | None = None) -> DataFrame:
    """Maximal runs of consecutive readings (seq order) with ``vc >= level``.

    Gaps and islands: readings of one run share the number of below-level
    readings before them, a running count carried across chunks. One row per
    run with its first and last seq, size, peak and first and last ``ts``.
    ``level`` is a column of ``readings`` or of ``attributes`` (``keys`` and what is known about each);
    keys that the latter lacks have no runs.
    """
    scan = _scan(readings, keys, distinct_on, rows_per_chunk)
    rows = scan.rows if attributes is None else scan.described(attributes, how="inner")
    rows = rows.withColumn("_above", F.col("vc") >= F.col(level))
    below = F.when(~F.col("_above"), 1).otherwise(0)
    carry = scan.prior_totals(rows=rows, below=(F.sum(below), "sum"))
    rows = scan.attach(carry, rows).withColumn(
        "_run", F.coalesce(F.col("prior_below"), F.lit(0)) + F.sum(below).over(scan.running()))
    return scan.grouped(
        rows.where(F.col("_above")), [*keys, "_run"],
        [F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
         F.count(F.lit(1)).alias("readings"), F.max("vc").alias("peak_vc"),
         F.min_by("ts", "seq").alias("start_ts"), F.max_by("ts", "seq").alias("end_ts")],
        [F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"),
         F.sum("readings").alias("readings"), F.max("peak_vc").alias("peak_vc"),
         F.min_by("start_ts", "first_seq").alias("start_ts"), F.max_by("end_ts", "last_seq").alias("end_ts")],
    ).drop("_run")


def top_k_per_key(readings: DataFrame, k: int = 3, keys: Sequence[str] = KEYS) -> DataFrame:
    """Each key's ``k`` highest readings, ties by smaller seq, ranked from 1.

    Spark plans a partial per-split limit of ``k`` rows per key before the
    shuffle (``WindowGroupLimit``), so a hot key sends at most ``k`` rows per
    input split.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("vc").desc(), F.col("seq").asc())
    return (readings.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(*keys, F.col("rank").cast("int"), "vc", "seq"))


def _with_tops(rows: DataFrame, k: int, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Adds ``_tops``, the ``k`` largest ``vc`` so far, descending.

    The first is the running maximum. Of a new value and the maximum before it the smaller is passed on,
    so the values passed on are all but the largest, and their running maximum is the second; and so on.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rows = rows.withColumn("_value", F.col("vc"))
    for i in range(k):
        best = F.max("_value").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        before = F.max("_value").over(w.rowsBetween(Window.unboundedPreceding, -1))
        rows = rows.withColumns({f"_top{i}": best, "_before": before}).withColumn(
            "_value", F.when(F.col("_value").isNotNull() & F.col("_before").isNotNull(), F.least("_value", "_before")))
    tops = [f"_top{i}" for i in range(k)]
    return rows.withColumn("_tops", F.array_compact(F.array(*tops))).drop("_value", "_before", *tops)


def running_top_k(readings: DataFrame, k: int = 3, keys: Sequence[str] = KEYS,
                  distinct_on: str | None = "seq",
                  rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """After each reading, its key's ``k`` largest levels so far, descending, duplicates kept.

    Each chunk's running values are merged with the top ``k`` of all earlier chunks of its key.
    """
    scan = _scan(readings.select("seq", *keys, "vc"), keys, distinct_on, rows_per_chunk)
    highest = Window.partitionBy(KEY, CHUNK).orderBy(F.col("vc").desc())
    best = scan.rows.select(KEY, CHUNK, "vc", F.row_number().over(highest).alias("_rank")).where(
        (F.col("_rank") <= k) & (F.col(CHUNK) != WHOLE))
    by_chunk = _with_tops(best, k, [KEY], [CHUNK, "_rank"]).groupBy(KEY, CHUNK).agg(F.max_by("_tops", "_rank").alias("_tops"))
    earlier = by_chunk.select(KEY, CHUNK, F.lag("_tops").over(Window.partitionBy(KEY).orderBy(CHUNK)).alias("_earlier"))
    rows = scan.attach(earlier, _with_tops(scan.rows, k, [KEY, CHUNK], scan.order))
    merged = F.slice(F.sort_array(F.concat("_earlier", "_tops"), asc=False), 1, k)
    return rows.select("seq", *keys, "vc", F.coalesce(merged, "_tops").alias(f"top{k}"))


def global_window_totals(readings: DataFrame, fire: Column, keys: Sequence[str] = KEYS, **kw) -> DataFrame:
    """A per-key window that never ends and fires where ``fire`` holds.

    Emits, at each firing reading, the count and BIGINT sum of all the key's
    readings so far (the window's contents are never evicted).
    """
    totals = with_running_totals(readings.withColumn("_fire", fire), keys=keys, **kw)
    return totals.where(F.col("_fire")).drop("_fire")
