"""Message-log sink: write values to a topic with a checkpoint.

Spark's Kafka sink delivers at least once; readers that need each record
once read committed records and drop replays by the source record id (see
:func:`tidewater.sources.relay.committed`). Needs the Kafka connector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def as_records(df: DataFrame, value: Column, key: Column | None = None) -> DataFrame:
    """The ``key``/``value`` columns a Kafka sink writes."""
    return df.select((key if key is not None else F.lit(None)).cast("string").alias("key"),
                     value.cast("string").alias("value"))


def write_topic(df: DataFrame, servers: str, topic: str, checkpoint: str,
                transaction_timeout_ms: int = 600_000) -> StreamingQuery:
    return (df.writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("kafka.transaction.timeout.ms", transaction_timeout_ms)
            .option("checkpointLocation", checkpoint).start())


def relay_topic(spark, servers: str, source_topic: str, target_topic: str, checkpoint: str) -> StreamingQuery:
    """Copy committed records of one topic to another, dropping replays by source record id.

    The checkpoint records source offsets and the de-duplication state, so a
    restart neither loses nor re-relays records for readers that drop
    replays by source id.
    """
    from tidewater.sources.relay import kafka_stream

    src = kafka_stream(spark, servers, source_topic).dropDuplicates(["record_id"])
    return write_topic(as_records(src, F.col("value"), F.col("record_id")), servers, target_topic, checkpoint)
