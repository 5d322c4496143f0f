"""Delivery jobs: checkpointed streams from the tables into sinks, read back.

Each job streams a table's files (``readStream``) through the operators into
a sink under a fresh folder of the cluster's checkpoint root
(``spark.checkpoint.dir``), drains what has landed (``availableNow``) and
returns what a reader of the sink finds. Running the same job again with the
same ``out_dir`` resumes from its checkpoint and adds only new input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.common import prepare
from tidewater.sinks import custom, database, files, kafka
from tidewater.session import job_dir, ship_package
from tidewater.sources import relay, text
from tidewater.sources.tables import day_start
from tidewater.streaming.merged import latest_rows, upsert_batches
from tidewater.streaming.runner import finish, stream_table, trigger_args


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or job_dir(spark, name)


def deduplicate_stream(spark: SparkSession, source: str, out: str, available_now: bool = True,
                       interval: str = "5 seconds"):
    """Readings with each seq once, appended to a parquet table; state in RocksDB.

    De-duplication state holds every seq seen, so the result does not depend
    on how redeliveries are spread over micro-batches or restarts.
    """
    rows = stream_table(spark, source).dropDuplicates(["seq"])
    return (rows.writeStream.format("parquet").option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(**trigger_args(available_now, interval)).start(f"{out}/table"))


def deduplicate_redeliveries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each arrival seq once, all columns unchanged, via a checkpointed stream into a table."""
    spark = prepare(spark)
    out = _out(spark, "deduplicate_redeliveries", out_dir)
    finish(deduplicate_stream(spark, _path(data_dir, "gauge_readings"), out))
    return spark.read.parquet(f"{out}/table")


def keyed_totals_stream(spark: SparkSession, source: str, out: str, keys: list, aggs: list,
                        available_now: bool = True, interval: str = "5 seconds"):
    """A continuously updated aggregate per key, upserted to a table at every commit.

    Update mode emits only the keys a micro-batch changed; the state store
    keeps the running aggregates, so a restart resumes the totals from the
    checkpoint instead of recounting.
    """
    rows = stream_table(spark, source).where(F.col("vc").isNotNull()).dropDuplicates(["seq"])
    agg = rows.groupBy(*keys).agg(*aggs)
    names = agg.columns[: len(keys)]
    return (agg.writeStream.outputMode("update").foreachBatch(upsert_batches(f"{out}/table", names))
            .option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(**trigger_args(available_now, interval)).start())


def checkpointed_keyed_sum(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total level and count per sensor, kept by a restartable stream (5 s checkpoints)."""
    spark = prepare(spark)
    out = _out(spark, "checkpointed_keyed_sum", out_dir)
    aggs = [F.count(F.lit(1)).alias("readings"), F.sum(F.col("vc").cast("long")).alias("total_vc")]
    finish(keyed_totals_stream(spark, _path(data_dir, "gauge_readings"), out, ["sensor_id"], aggs))
    return latest_rows(spark, f"{out}/table", ["sensor_id"]).select("sensor_id", "readings", "total_vc")


def streaming_daily_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per sensor and UTC day summaries from the reading stream; late rows update their day."""
    spark = prepare(spark)
    out = _out(spark, "streaming_daily_summary", out_dir)
    aggs = [F.count(F.lit(1)).alias("readings"), F.sum(F.col("vc").cast("long")).alias("total_vc"),
            F.min("vc").alias("min_vc"), F.max("vc").alias("max_vc")]
    keys = ["sensor_id", day_start("ts").alias("day_start")]
    finish(keyed_totals_stream(spark, _path(data_dir, "gauge_readings"), out, keys, aggs))
    return latest_rows(spark, f"{out}/table", ["sensor_id", "day_start"]).select(
        "sensor_id", "day_start", "readings", "total_vc", "min_vc", "max_vc")


def stream_ingest_daily_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landed lines to per-id daily summaries, continuously; malformed lines to a quarantine table.

    Two queries share the line stream: one appends malformed lines to the
    quarantine, one keeps the daily aggregates. Each has its own checkpoint,
    which records the files already read.
    """
    spark = prepare(spark)
    out = _out(spark, "stream_ingest_daily_summary", out_dir)
    lines = text.parsed(stream_table(spark, _path(data_dir, "sensor_lines")))
    bad = (text.quarantined(lines).writeStream.format("parquet")
           .option("checkpointLocation", f"{out}/_checkpoint_quarantine")
           .trigger(availableNow=True).start(f"{out}/quarantine"))
    good = lines.where(F.col("valid"))
    agg = good.groupBy("id", day_start("ts").alias("day_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum(F.col("vc").cast("long")).alias("total_vc"),
        F.min("vc").alias("min_vc"), F.max("vc").alias("max_vc"))
    summary = (agg.writeStream.outputMode("update").foreachBatch(upsert_batches(f"{out}/table", ["id", "day_start"]))
               .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    finish(bad)
    finish(summary)
    return latest_rows(spark, f"{out}/table", ["id", "day_start"])


def exactly_once_relay(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Committed 'gauge-raw' records relayed once each to a target log, read back committed-only.

    The target is a file-sink log (the same projection goes to a live topic
    with :func:`tidewater.sinks.kafka.write_topic`): its commit log makes
    each micro-batch visible once, and replays are dropped by source
    record id in the stream's state.
    """
    spark = prepare(spark)
    out = _out(spark, "exactly_once_relay", out_dir)
    src = stream_table(spark, _path(data_dir, "relay_records"))
    relayed = (src.where((F.col("txn_status") == "committed") & (F.col("topic") == "gauge-raw"))
               .dropDuplicates(["record_id"])
               .select(F.col("record_id").alias("source_record_id"),
                       relay.decoded("record_key").alias("record_key"), relay.decoded("value").alias("value")))
    q = (relayed.writeStream.format("parquet").option("checkpointLocation", f"{out}/_checkpoint")
         .trigger(availableNow=True).start(f"{out}/target"))
    finish(q)
    return spark.read.parquet(f"{out}/target")


def bucketed_file_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Generated records as text lines in hourly folders of rolling ``du_*.log`` files, read back.

    Files roll at 1 MiB or at the 10 s trigger and become visible only when
    their micro-batch commits; a restart replays uncommitted batches into the
    same file names. (:func:`tidewater.sinks.files.write_bucketed_text` is the
    alternative on Spark's own file sink, which works on any file system but
    names files itself.)
    """
    spark = prepare(spark)
    ship_package(spark)
    out = _out(spark, "bucketed_file_sink", out_dir)
    src = stream_table(spark, _path(data_dir, "relay_records"))
    numbers = (src.where((F.col("txn_status") == "committed") & (F.col("topic") == "numbers"))
               .dropDuplicates(["record_id"])
               .select("kafka_timestamp", relay.decoded("value").alias("value"))
               .where(F.col("value").isNotNull()))
    q = files.write_rolling_logs(numbers, F.col("value"), F.col("kafka_timestamp"), f"{out}/logs",
                                 f"{out}/_checkpoint")
    finish(q)
    return files.read_rolling_logs(spark, f"{out}/logs")


def bulk_file_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """De-duplicated readings as parquet in hourly event-time folders, read back."""
    spark = prepare(spark)
    out = _out(spark, "bulk_file_sink", out_dir)
    src = stream_table(spark, _path(data_dir, "gauge_readings")).dropDuplicates(["seq"]).drop("source")
    q = files.write_bucketed_columnar(src, F.timestamp_seconds("ts"), f"{out}/files", f"{out}/_checkpoint",
                                      spread=F.col("seq"))
    finish(q)
    return spark.read.schema(
        "seq BIGINT, sensor_id STRING, ts BIGINT, vc INT, arrival_time TIMESTAMP, bucket STRING"
    ).parquet(f"{out}/files")


def _local_database(path: str):
    def connect():
        import sqlite3

        return sqlite3.connect(path, timeout=120)

    return connect


def jdbc_sink_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, connect=None) -> DataFrame:
    """Generated records split in two fields, inserted into ``number_fields`` in batches of 100 and read back.

    ``connect`` opens a connection to the database, from any task. Without it the table goes to a database file in the
    job folder, which every executor must have mounted.
    """
    spark = prepare(spark)
    ship_package(spark)
    out = _out(spark, "jdbc_sink_job", out_dir)
    connect = connect or _local_database(f"{out.replace('file:', '')}/numbers.db")
    connection = connect()
    for statement in (database.LEDGER, "CREATE TABLE IF NOT EXISTS number_fields (record_id VARCHAR(200), prefix TEXT, suffix TEXT)"):
        connection.cursor().execute(statement)
    connection.commit()
    connection.close()

    rows = relay.split_fields(relay.numbers(stream_table(spark, _path(data_dir, "relay_records")))).select("record_id", "prefix", "suffix")
    writer = database.InsertWriter(connect, "INSERT INTO number_fields (record_id, prefix, suffix) VALUES (?, ?, ?)")
    finish(rows.writeStream.foreachBatch(database.batch_inserts(writer, "number_fields"))
           .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    return database.read_query(spark, connect, "SELECT record_id, prefix, suffix FROM number_fields WHERE rowid % ? = ?",
                               "record_id string, prefix string, suffix string")


def relay_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_path(data_dir, "relay_records"))


def kafka_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``key``/``value`` records a topic writer receives: generated number_N strings.

    With a broker and the Kafka connector, pass a stream of these rows to
    :func:`tidewater.sinks.kafka.write_topic`.
    """
    spark = prepare(spark)
    return kafka.as_records(relay.numbers(relay_table(spark, data_dir)), F.col("value"))


def custom_sink_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Generated strings handed to a user sink (open, write per record, close), read back.

    The example writer writes files with Python's file API, so its folder
    must be mounted on every executor; the job folder is used in local runs.
    """
    spark = prepare(spark)
    ship_package(spark)
    out = _out(spark, "custom_sink_job", out_dir).replace("file:", "")
    src = stream_table(spark, _path(data_dir, "relay_records"))
    numbers = (src.where((F.col("txn_status") == "committed") & (F.col("topic") == "numbers"))
               .dropDuplicates(["record_id"]).select(relay.decoded("value").alias("value"))
               .where(F.col("value").isNotNull()))
    q = (numbers.writeStream.foreach(custom.LineFileWriter(f"{out}/lines"))
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())
    finish(q)
    return spark.read.schema("value STRING").text(f"{out}/lines/*.txt")
