"""Streaming forms of the per-sensor alert jobs.

* :func:`jump_alert_stream` keeps each sensor's previous level in value
  state (``transformWithStateInPandas``), emitting alerts per key in seq order.
* :func:`threshold_alert_stream` reads threshold updates as a second stream
  into a table and applies, in each readings micro-batch, the latest update
  that arrived before each reading.

Both de-duplicate redelivered readings in state first, so a replayed
micro-batch or a restart never alerts twice for one seq. Within a key,
readings must arrive in seq order across micro-batches (as they do when seq
is the arrival order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import thresholds
from tidewater.operators.processors import JUMP_ALERT_SCHEMA, JumpAlertProcessor
from tidewater.streaming.runner import BATCH_COL, stream_table, trigger_args


def readings_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed readings as a stream: null levels skipped, each seq once."""
    return (stream_table(spark, source, max_files_per_trigger)
            .where(F.col("vc").isNotNull()).dropDuplicates(["seq"]))


def jump_alert_stream(spark: SparkSession, source: str, out: str, limit: int = 10,
                      available_now: bool = True, interval: str = "5 seconds",
                      max_files_per_trigger: int | None = None):
    """Alerts appended to ``out/table`` as readings stream in; state survives restarts."""
    _ = spark.streams.active
    rows = readings_stream(spark, source, max_files_per_trigger).select("seq", "sensor_id", "vc")
    alerts = rows.groupBy("sensor_id").transformWithStateInPandas(
        JumpAlertProcessor(limit=limit), JUMP_ALERT_SCHEMA, "Append", "None")
    return (alerts.writeStream.format("parquet").option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(**trigger_args(available_now, interval)).start(f"{out}/table"))


def update_stream(spark: SparkSession, source: str, out: str, available_now: bool = True,
                  interval: str = "5 seconds"):
    """Threshold updates appended once each (by update_id) to ``out/updates``."""
    ups = stream_table(spark, source).dropDuplicates(["update_id"]).select("update_id", "seq", "threshold")
    return (ups.writeStream.format("parquet").option("checkpointLocation", f"{out}/_checkpoint_updates")
            .trigger(**trigger_args(available_now, interval)).start(f"{out}/updates"))


def threshold_alert_stream(spark: SparkSession, source: str, out: str, default: int = 0,
                           available_now: bool = True, interval: str = "5 seconds",
                           max_files_per_trigger: int | None = None):
    """Readings above the threshold in force when they arrived, appended per micro-batch.

    Each micro-batch reads the updates table as it stands (the update stream
    runs ahead of the readings) and stores its alerts under its batch id, so
    a replayed batch overwrites rather than duplicates.
    """
    updates_path = f"{out}/updates"

    def write(batch: DataFrame, batch_id: int) -> None:
        # The ordered scan reads its input twice (chunk sizes, then rows); keep
        # the micro-batch so its stateful de-duplication runs once.
        batch = batch.persist()
        ups = batch.sparkSession.read.parquet(updates_path)
        alerts = thresholds.threshold_alerts(batch, ups, default=default)
        try:
            alerts.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
                f"{out}/alerts/{BATCH_COL}={batch_id}")
        finally:
            batch.unpersist()

    rows = readings_stream(spark, source, max_files_per_trigger).select("seq", "sensor_id", "vc")
    return (rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_checkpoint_alerts")
            .trigger(**trigger_args(available_now, interval)).start())


def silence_alert_stream(spark: SparkSession, source: str, out: str, gap_ms: int = 900_000,
                         delay: str = "0 seconds", available_now: bool = True, interval: str = "5 seconds",
                         max_files_per_trigger: int | None = None):
    """Sensors that fall silent for ``gap_ms`` of event time, from keyed state with event-time timers."""
    from tidewater.operators.processors import SILENCE_SCHEMA, SilenceAlertProcessor

    _ = spark.streams.active
    rows = (readings_stream(spark, source, max_files_per_trigger)
            .select("sensor_id", F.timestamp_seconds("ts").alias("event_time"))
            .withWatermark("event_time", delay))
    alerts = rows.groupBy("sensor_id").transformWithStateInPandas(
        SilenceAlertProcessor(gap_ms=gap_ms), SILENCE_SCHEMA, "Append", "EventTime")
    return (alerts.writeStream.format("parquet").option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(**trigger_args(available_now, interval)).start(f"{out}/table"))
