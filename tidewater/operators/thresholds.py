"""A global threshold broadcast from an update stream, applied as an as-of join.

A reading's threshold is that of the latest update strictly before it in
arrival order (greatest update ``seq`` below the reading's; among updates
sharing that ``seq`` the largest ``update_id``), or ``default`` before the
first update. Updates never apply retroactively.

Rather than a range join against every update (or a broadcast of an update
history that grows with the data), readings and updates are merged into one
stream ordered by ``(seq, kind, update_id)`` with readings before updates of
the same ``seq``, and a chunked prefix scan carries the latest update, a
running maximum of ``(seq, update_id, threshold)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordered import OrderedScan

GLOBAL_ROWS_PER_CHUNK = 250_000


def _timeline(readings: DataFrame, updates: DataFrame, rows_per_chunk: int) -> tuple[OrderedScan, DataFrame]:
    r = readings.select(
        "seq", "sensor_id", "vc", F.lit(0).alias("_kind"), F.lit(None).cast("long").alias("update_id"),
        F.lit(None).cast("int").alias("threshold"))
    u = updates.select(
        "seq", F.lit(None).cast("string").alias("sensor_id"), F.lit(None).cast("int").alias("vc"),
        F.lit(1).alias("_kind"), "update_id", F.col("threshold").cast("int"))
    merged = r.unionByName(u).withColumn(
        "_uid", F.struct("_kind", F.when(F.col("_kind") == 0, F.col("seq")).otherwise(F.col("update_id"))))
    scan = OrderedScan(merged, [], ["seq", "_kind", "update_id"], position="seq", distinct_on="_uid",
                       rows_per_chunk=rows_per_chunk)
    update = F.when(F.col("_kind") == 1, F.struct("seq", "update_id", "threshold"))
    carry = scan.prior_totals(last=(F.max(update), "max"))
    rows = scan.attach(carry)
    latest = F.greatest(F.col("prior_last"), F.max(update).over(scan.before()))
    return scan, rows.withColumn("_latest", latest).drop("prior_last")


def threshold_alerts(readings: DataFrame, updates: DataFrame, default: int = 0,
                     rows_per_chunk: int = GLOBAL_ROWS_PER_CHUNK) -> DataFrame:
    """Readings with ``vc`` strictly above the threshold in force when they arrived."""
    _, rows = _timeline(readings, updates, rows_per_chunk)
    threshold = F.coalesce(F.col("_latest.threshold"), F.lit(default)).cast("int")
    return (rows.where(F.col("_kind") == 0)
            .select("seq", "sensor_id", "vc", threshold.alias("threshold"))
            .where(F.col("vc") > F.col("threshold")))


def validity_ranges(readings: DataFrame, updates: DataFrame,
                    rows_per_chunk: int = GLOBAL_ROWS_PER_CHUNK) -> DataFrame:
    """Per update: the seq range ``(from_seq, to_seq]`` it governs and its reading count.

    ``to_seq`` is the seq of the next update in ``(seq, update_id)`` order,
    null for the last. The count groups readings by the update in force.
    """
    scan, rows = _timeline(readings, updates, rows_per_chunk)
    nxt = F.when(F.col("_kind") == 1, F.struct("seq", "update_id"))
    following = scan.prior_totals(rows=rows, following=True, next=(F.min(nxt), "min"))
    rows = scan.attach(following, rows)
    next_update = F.least(F.col("prior_next"), F.min(nxt).over(scan.after()))
    ups = rows.where(F.col("_kind") == 1).select(
        "update_id", "threshold", F.col("seq").alias("from_seq"), next_update["seq"].alias("to_seq"))
    counts = (rows.where((F.col("_kind") == 0) & F.col("_latest").isNotNull())
              .groupBy(F.col("_latest.update_id").alias("update_id")).agg(F.count(F.lit(1)).alias("readings")))
    return ups.join(counts, "update_id", "left").select(
        "update_id", "threshold", "from_seq", "to_seq", F.coalesce("readings", F.lit(0)).alias("readings"))
