"""A global running count that continues from its restored total after a restart.

Each micro-batch numbers its readings in seq order starting after the total
stored by the batches before it; the total is kept under the batch id next
to the numbered rows, so a replayed batch rewrites the same files. Readings
must arrive in seq order across micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.running import record_counter
from tidewater.streaming.runner import BATCH_COL, stored, trigger_args

TOTALS = "_totals"


def _total_before(spark: SparkSession, out: str, batch_id: int) -> int:
    totals = stored(spark, f"{out}/{TOTALS}")
    if totals is None:
        return 0
    row = totals.where(F.col(BATCH_COL).cast("long") < batch_id).agg(F.max("total")).first()
    return 0 if row is None or row[0] is None else int(row[0])


def counter_stream(spark: SparkSession, readings: DataFrame, out: str, available_now: bool = True,
                   interval: str = "5 seconds"):
    """Append ``(seq, running_count)`` for every distinct seq to ``out/counts``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # The ordered scan reads its input twice (chunk sizes, then rows); keep
        # the micro-batch so its stateful de-duplication runs once.
        batch = batch.persist()
        start = _total_before(batch.sparkSession, out, batch_id)
        numbered = record_counter(batch, distinct_on=None, start=start).persist()
        try:
            numbered.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
                f"{out}/counts/{BATCH_COL}={batch_id}")
            total = numbered.agg(F.max("running_count").alias("total")).select(
                F.coalesce("total", F.lit(start)).alias("total"))
            total.write.mode("overwrite").parquet(f"{out}/{TOTALS}/{BATCH_COL}={batch_id}")
        finally:
            numbered.unpersist()
            batch.unpersist()

    return (readings.select("seq").dropDuplicates(["seq"]).writeStream.foreachBatch(write)
            .option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(**trigger_args(available_now, interval)).start())


def counts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/counts").select("seq", "running_count")
