"""Exact watermark rules on a stream, with a side output for rows that come too late.

Spark's own watermark advances between micro-batches and drops late rows
without a side output, so its results depend on batching. Here each
micro-batch is tagged with the per-record rule of
:mod:`tidewater.operators.lateness`, seeded with the largest event time of
all earlier batches; that maximum is stored under the batch id next to the
tagged rows, so a replayed batch rewrites the same files. Too-late rows go
to their own table. Window results are the on-time (and accepted late) rows
aggregated over all batches, every window closed at the end of input.
Readings must arrive in seq order across micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import lateness
from tidewater.streaming.runner import BATCH_COL, stored, trigger_args

PROGRESS = "_progress"


def _seen_before(spark: SparkSession, out: str, batch_id: int) -> int | None:
    """Largest event time stored by the batches before ``batch_id`` (one number)."""
    prog = stored(spark, f"{out}/{PROGRESS}")
    if prog is None:
        return None
    row = prog.where(F.col(BATCH_COL).cast("long") < batch_id).agg(F.max("max_event_ms")).first()
    return None if row is None else row[0]


def _emit_closed(spark: SparkSession, out: str, batch_id: int, after_ms: int | None, upto_ms: int | None) -> None:
    """Sum on-time rows of windows whose end the watermark passed in this batch.

    A window closes once ``watermark >= end - 1``; rows arriving after that
    are late, so its on-time content is final and it is emitted exactly once.
    """
    if upto_ms is None:
        return
    tagged = spark.read.parquet(f"{out}/tagged").where(F.col("status") == lateness.ON_TIME)
    closing = F.col("window_end_ms") - 1 <= upto_ms
    if after_ms is not None:
        closing = closing & (F.col("window_end_ms") - 1 > after_ms)
    lateness.closed_windows(tagged.where(closing)).withColumn(BATCH_COL, F.lit(batch_id).cast("long")) \
        .write.mode("overwrite").parquet(f"{out}/windows/{BATCH_COL}={batch_id}")


def close_all_windows(spark: SparkSession, out: str, delay_ms: int = 3000) -> DataFrame:
    """At end of input, emit every window still open; returns all emitted windows."""
    seen = _seen_before(spark, out, 1 << 62)
    final_id = 1 << 40
    if seen is not None:
        tagged = spark.read.parquet(f"{out}/tagged").where(F.col("status") == lateness.ON_TIME)
        still_open = F.col("window_end_ms") - 1 > seen - delay_ms - 1
        lateness.closed_windows(tagged.where(still_open)).withColumn(BATCH_COL, F.lit(final_id)) \
            .write.mode("overwrite").parquet(f"{out}/windows/{BATCH_COL}={final_id}")
    return spark.read.parquet(f"{out}/windows").drop(BATCH_COL)


def lateness_stream(spark: SparkSession, readings: DataFrame, out: str, delay_ms: int = 3000,
                    lateness_ms: int = 5000, window_ms: int = 5000, available_now: bool = True,
                    interval: str = "2 seconds", emit_windows: bool = False):
    """Tag a readings stream; write ``out/tagged`` and the side output ``out/too_late``.

    With ``emit_windows`` each batch also appends to ``out/windows`` the
    windows its watermark closed; :func:`close_all_windows` flushes the rest
    at end of input.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # The ordered scan reads its input twice (chunk sizes, then rows); keep
        # the micro-batch so its stateful de-duplication runs once.
        batch = batch.persist()
        seen = _seen_before(batch.sparkSession, out, batch_id)
        tagged = lateness.audit(batch, delay_ms, lateness_ms, window_ms, distinct_on=None, seen_ms=seen)
        tagged = tagged.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).persist()
        try:
            tagged.where(F.col("status") != lateness.TOO_LATE).write.mode("overwrite").parquet(
                f"{out}/tagged/{BATCH_COL}={batch_id}")
            tagged.where(F.col("status") == lateness.TOO_LATE).write.mode("overwrite").parquet(
                f"{out}/too_late/{BATCH_COL}={batch_id}")
            top = tagged.agg(F.max("event_ms").alias("max_event_ms"))
            if seen is not None:
                top = top.select(F.greatest(F.col("max_event_ms"), F.lit(seen)).alias("max_event_ms"))
            top.write.mode("overwrite").parquet(f"{out}/{PROGRESS}/{BATCH_COL}={batch_id}")
        finally:
            tagged.unpersist()
            batch.unpersist()
        if emit_windows:
            now = _seen_before(batch.sparkSession, out, batch_id + 1)
            _emit_closed(batch.sparkSession, out, batch_id,
                         None if seen is None else seen - delay_ms - 1,
                         None if now is None else now - delay_ms - 1)

    return (readings.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(**trigger_args(available_now, interval)).start())


def tagged_rows(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/tagged")


def too_late_rows(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/too_late")
