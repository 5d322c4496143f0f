"""The message log: committed-only reads, replay removal, payload decoding.

``relay_records`` holds what a consumer of the log fetched: ``topic``,
``kafka_partition``, ``kafka_offset``, binary ``record_key`` and ``value``
and the ``txn_status`` of the writing transaction. A committed-only reader
never sees aborted records, and a record read again after a replay carries
the same ``record_id`` (``topic:partition:offset``), so it is kept once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parsing import parse_sensor_line, split_token


def decoded(col: str) -> Column:
    """UTF-8 bytes as text; null stays null."""
    return F.col(col).cast("string")


def committed(records: DataFrame, topic: str | None = None) -> DataFrame:
    """Records of ``topic`` (all topics if None) whose transaction committed, once per record_id.

    Replays are identical copies, so a hash ``distinct`` keeps one of each.
    """
    df = records.where(F.col("txn_status") == "committed")
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    return df.distinct()


def read_committed(records: DataFrame, topic: str = "gauge-raw") -> DataFrame:
    """A topic from the earliest offset, committed records only, value as text."""
    return committed(records, topic).select("record_id", "kafka_partition", "kafka_offset",
                                            decoded("value").alias("value"))


def kafka_stream(spark, servers: str, topic: str, group_prefix: str | None = None) -> DataFrame:
    """A live topic as a stream from the earliest offset, reading committed records only.

    Needs the Kafka connector on the classpath. The projection matches
    :func:`read_committed` so the same downstream operators apply.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest")
              .option("kafka.isolation.level", "read_committed"))
    if group_prefix:
        reader = reader.option("groupIdPrefix", group_prefix)
    df = reader.load()
    record_id = F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    return df.select(record_id.alias("record_id"), F.col("partition").alias("kafka_partition"),
                     F.col("offset").alias("kafka_offset"), decoded("value").alias("value"))


def parse_payloads(records: DataFrame, topic: str = "gauge-raw") -> DataFrame:
    """Committed sensor payloads parsed into readings; adds ``valid`` and the decoded ``text``.

    Null payloads (tombstones) are malformed.
    """
    df = committed(records, topic).select("record_id", decoded("value").alias("text"))
    return df.withColumn("_p", parse_sensor_line("text")).select(
        "record_id", "text", F.col("_p.valid").alias("valid"), F.col("_p.id").alias("id"),
        F.col("_p.ts").alias("ts"), F.col("_p.vc").alias("vc"))


def numbers(records: DataFrame, topic: str = "numbers") -> DataFrame:
    """Committed generated records with a non-null text value."""
    return (committed(records, topic).select("record_id", "kafka_timestamp", decoded("value").alias("value"))
            .where(F.col("value").isNotNull()))


def split_fields(df: DataFrame, value: str = "value", sep: str = "_") -> DataFrame:
    """``number_7`` to ``prefix='number'``, ``suffix='7'``; no separator gives a null suffix."""
    return df.withColumn("prefix", split_token(value, sep, 0)).withColumn("suffix", split_token(value, sep, 1))


def offset_audit(records: DataFrame) -> DataFrame:
    """Per topic partition: committed, aborted and replayed records, offset span and gaps.

    Distinct records are distinct ``record_id`` values; a gap is a pair of
    consecutive distinct offsets more than 1 apart, found with a chunked scan
    over offsets (a partition of the log is one big key).
    """
    from tidewater.operators.ordered import OrderedScan, previous_value

    per_record = records.groupBy("topic", "kafka_partition", "record_id").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("kafka_offset").alias("kafka_offset"),
        F.first("txn_status").alias("txn_status"))
    scan = OrderedScan(per_record, ["topic", "kafka_partition"], ["kafka_offset"], position="kafka_offset")
    rows = scan.attach(scan.prior_rows(1, ["kafka_offset"]))
    rows = OrderedScan.finish(rows.withColumn("_prev", previous_value(scan, rows, "kafka_offset")))
    return rows.groupBy("topic", "kafka_partition").agg(
        F.count(F.when(F.col("txn_status") == "committed", 1)).alias("committed"),
        F.count(F.when(F.col("txn_status") == "aborted", 1)).alias("aborted"),
        F.sum(F.col("_copies") - 1).alias("replays"),
        F.min("kafka_offset").alias("min_offset"), F.max("kafka_offset").alias("max_offset"),
        F.count(F.when(F.col("kafka_offset") - F.col("_prev") > 1, 1)).alias("gaps"))
