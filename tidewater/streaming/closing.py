"""Windows over arrival time that a stream emits once each, when they close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import materialized
from tidewater.streaming.runner import BATCH_COL, stored, stream_table, trigger_args

WINDOW = ["sensor_id", "window_start", "window_end"]


def folded(rows: DataFrame) -> DataFrame:
    """One row a sensor and window from readings or earlier results: the last-arrived ``seq`` and ``ts``, and ``total_vc``."""
    return rows.groupBy(*WINDOW).agg(F.max(F.struct("seq", "ts")).alias("last"), F.sum("total_vc").alias("total_vc")).select(
        *WINDOW, "last.seq", "last.ts", "total_vc")


def window_stream(spark: SparkSession, source: str, out: str, size: str = "5 seconds", available_now: bool = True,
                  interval: str = "5 seconds", max_files_per_trigger: int | None = None):
    """Appends each window to ``out/closed`` once a reading has arrived at or after its end, of any sensor.

    Only the windows still open are kept, in ``out/open``. Readings arrive in the order of their arrival time, so one that
    is a window's length older than earlier batches is a redelivery and is dropped; younger ones are known by seq.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = materialized(batch, "arrivals")
        session, now = batch.sparkSession, batch.agg(F.max("arrival_time")).first()[0]
        window = F.window("arrival_time", size)
        rows = batch.select("sensor_id", window.start.alias("window_start"), window.end.alias("window_end"), "seq", "ts",
                            F.col("vc").cast("long").alias("total_vc"))
        before = stored(session, f"{out}/open/{BATCH_COL}={batch_id - 1}") if batch_id else None
        windows = folded(rows if before is None else rows.unionByName(before))
        closed = F.lit(False) if now is None else F.col("window_end") <= F.lit(now)
        windows = materialized(windows.withColumn("closed", closed), "windows")
        windows.where("closed").drop("closed").write.mode("overwrite").parquet(f"{out}/closed/{BATCH_COL}={batch_id}")
        windows.where("not closed").drop("closed").write.mode("overwrite").parquet(f"{out}/open/{BATCH_COL}={batch_id}")

    rows = stream_table(spark, source, max_files_per_trigger).where("vc is not null").withWatermark("arrival_time", size)
    rows = rows.dropDuplicates(["seq", "arrival_time"]).select("seq", "sensor_id", "ts", "vc", "arrival_time")
    return (rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(**trigger_args(available_now, interval)).start())


def all_windows(spark: SparkSession, out: str) -> DataFrame:
    """The emitted windows and, as the input has ended, those that were still open."""
    still_open = spark.read.parquet(f"{out}/open")
    last = still_open.select(F.max(BATCH_COL)).first()[0]
    newest = still_open.where(F.col(BATCH_COL) == last) if last is not None else still_open
    return spark.read.parquet(f"{out}/closed").unionByName(newest).drop(BATCH_COL)
