"""Streams that keep a table with one row a key up to date: silent sensors, a keyed topic, a status board."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.silence import silence_alerts
from tidewater.sources import relay
from tidewater.streaming.merged import MergedTable
from tidewater.streaming.runner import BATCH_COL, stream_table, trigger_args


def _start(rows: DataFrame, write, out: str, available_now: bool, interval: str):
    return (rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(**trigger_args(available_now, interval)).start())


def _sensors(rows: DataFrame) -> DataFrame:
    last = F.max(F.struct("last_ts", "alerted"))
    return rows.groupBy("sensor_id").agg(last.alias("last"), F.max("last_seq").alias("last_seq")).select("sensor_id", "last.*", "last_seq")


def silence_stream(spark: SparkSession, source: str, out: str, timeout: int = 21_600, delay: int = 3,
                   available_now: bool = True, interval: str = "5 seconds", max_files_per_trigger: int | None = None):
    """Alerts on silent sensors, appended to ``out/alerts`` as the readings of any sensor show the silence.

    Readings can be delivered repeatedly, but a new one must not have a smaller seq than those of earlier batches;
    that ends the stream with an error.
    """
    sensors = MergedTable(f"{out}/sensors", _sensors)

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        path = f"{out}/readings/{BATCH_COL}={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        batch = session.read.schema(batch.schema).parquet(path)
        known = sensors.read(session, before=batch_id)
        if known is None:
            known = session.createDataFrame([], "sensor_id string, last_ts long, alerted boolean, last_seq long")
        last_seq = known.agg(F.max("last_seq")).first()[0]
        if last_seq is not None:
            # Only readings that are out of order are looked up among earlier ones.
            seen = session.read.parquet(f"{out}/readings").where(F.col(BATCH_COL) < batch_id).select("seq")
            late = batch.where(F.col("seq") <= last_seq).join(seen, "seq", "left_anti").agg(F.min("seq")).first()[0]
            if late is not None:
                raise ValueError(f"reading {late} came after reading {last_seq} had been processed; feed readings in seq order")
            batch = batch.where(F.col("seq") > last_seq)
        high = batch.agg(F.max("seq")).first()[0]
        alerts, state = silence_alerts(batch, known, timeout, delay)
        alerts.write.mode("overwrite").parquet(f"{out}/alerts/{BATCH_COL}={batch_id}")
        sensors.write(state.withColumn("last_seq", F.lit(high if high is not None else last_seq).cast("long")), batch_id)

    rows = stream_table(spark, source, max_files_per_trigger).select("seq", "sensor_id", "ts", "arrival_time")
    return _start(rows, write, out, available_now, interval)


def _latest_records(rows: DataFrame) -> DataFrame:
    return rows.groupBy("kafka_partition", "record_key").agg(
        F.max_by("value", "kafka_offset").alias("value"), F.max("kafka_offset").alias("kafka_offset"))


def topic_table(out: str) -> MergedTable:
    """The latest record of each key and partition; deleted keys stay with a null value, so that no older record revives them."""
    return MergedTable(f"{out}/table", _latest_records)


def topic_table_stream(spark: SparkSession, source: str, out: str, topic: str, available_now: bool = True,
                       interval: str = "5 seconds", max_files_per_trigger: int | None = None):
    """Keeps :func:`topic_table` up to date with the committed records of ``topic`` that have a key."""
    rows = stream_table(spark, source, max_files_per_trigger).where(
        (F.col("topic") == topic) & (F.col("txn_status") == "committed") & F.col("record_key").isNotNull())
    rows = rows.select("kafka_partition", relay.decoded("record_key").alias("record_key"), relay.decoded("value").alias("value"), "kafka_offset")
    return _start(rows, topic_table(out).write, out, available_now, interval)


def _latest_readings(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sensor_id").agg(
        F.max(F.struct("ts", "seq", "vc")).alias("last"), F.max("arrival_time").alias("arrival_time")).select("sensor_id", "last.*", "arrival_time")


def status_table(out: str) -> MergedTable:
    """Per sensor the reading with the latest event time (then the largest seq) and the latest arrival of any."""
    return MergedTable(f"{out}/table", _latest_readings)


def status_stream(spark: SparkSession, source: str, out: str, available_now: bool = True, interval: str = "5 seconds",
                  max_files_per_trigger: int | None = None):
    """Keeps :func:`status_table` up to date; redelivered readings change nothing, so none are remembered."""
    rows = stream_table(spark, source, max_files_per_trigger).where("vc is not null").select("sensor_id", "ts", "seq", "vc", "arrival_time")
    return _start(rows, status_table(out).write, out, available_now, interval)


def status_board(gauges: DataFrame, status: DataFrame) -> DataFrame:
    """One row per gauge: its latest level, whether that is an alarm, and the seconds since it last sent anything,
    counted up to the latest arrival of any sensor. Gauges that never reported have nulls."""
    now = status.agg(F.max("arrival_time")).first()[0]
    silent = F.unix_micros(F.lit(now).cast("timestamp")) - F.unix_micros("arrival_time")
    board = gauges.select("gauge_id", "basin", "alert_level").join(status, F.col("gauge_id") == F.col("sensor_id"), "left")
    return board.select("gauge_id", "basin", F.col("ts").alias("last_ts"), F.col("vc").alias("last_vc"),
                        (F.col("vc") >= F.col("alert_level")).alias("in_alarm"), F.floor(silent / 1_000_000).alias("silent_s"))
