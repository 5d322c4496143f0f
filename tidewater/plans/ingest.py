"""Ingest jobs: landed text lines, the message log, generated records, price lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import parsing
from tidewater.operators import market
from tidewater.operators.lookup import price_lines
from tidewater.plans.common import prepare
from tidewater.session import job_dir
from tidewater.sources import relay, sequence
from tidewater.sources.tables import table
from tidewater.streaming.ingest import ingest_stream, ingested
from tidewater.streaming.runner import finish, stream_table


def read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines exactly as stored, one row per line."""
    return table(prepare(spark), data_dir, "sensor_lines").select("line_id", "source_file", "line_no", "value")


def _ingest(spark: SparkSession, data_dir: str, name: str, out_dir: str | None) -> str:
    spark = prepare(spark)
    out = out_dir or job_dir(spark, name)
    lines = stream_table(spark, f"{data_dir.rstrip('/')}/sensor_lines.parquet").select(
        "line_id", "source_file", "line_no", "value")
    finish(ingest_stream(lines, out))
    return out


def ingest_sensor_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid landed lines as typed readings with event time, from the ingest stream's readings table.

    The same run writes malformed lines to the quarantine table; restarting
    with the same ``out_dir`` skips files already ingested.
    """
    return ingested(spark, _ingest(spark, data_dir, "ingest_sensor_lines", out_dir), "readings")


def sensor_line_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Malformed landed lines with their file, line number and original text (the quarantine table)."""
    return ingested(spark, _ingest(spark, data_dir, "sensor_line_quarantine", out_dir), "quarantine")


def _relay(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(prepare(spark), data_dir, "relay_records")


def read_committed_topic(spark: SparkSession, data_dir: str, topic: str = "gauge-raw") -> DataFrame:
    """A topic from the earliest offset, committed records only, value as text."""
    return relay.read_committed(_relay(spark, data_dir), topic)


def parse_relay_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Committed sensor payloads parsed into readings; malformed payloads written to a quarantine table.

    Parsing runs once; the parsed records are written to the job folder and
    both the readings and the quarantine (record id and text) are read from it.
    """
    out = out_dir or job_dir(prepare(spark), "parse_relay_readings")
    parsed = relay.parse_payloads(_relay(spark, data_dir))
    parsed.write.mode("overwrite").parquet(f"{out}/parsed")
    stored = spark.read.parquet(f"{out}/parsed")
    stored.where(~F.col("valid")).select("record_id", "text").write.mode("overwrite").parquet(f"{out}/quarantine")
    return stored.where(F.col("valid")).select("record_id", "id", "ts", "vc")


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated records split into prefix and suffix on '_'."""
    return relay.split_fields(relay.numbers(_relay(spark, data_dir))).select("record_id", "prefix", "suffix")


def relay_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: committed, aborted and replayed records, offset span and gaps."""
    return relay.offset_audit(_relay(spark, data_dir))


def generate_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """``number_0`` .. ``number_(n-1)``, n being the committed records of the 'numbers' topic.

    ``n`` is one number computed by Spark and brought to the driver to size
    the index range.
    """
    n = relay.committed(_relay(spark, data_dir), "numbers").select(F.count(F.lit(1))).first()[0]
    return sequence.numbered(spark, int(n))


def price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every seller's offer for each price request, with a price line."""
    spark = prepare(spark)
    return price_lines(table(spark, data_dir, "price_requests"), table(spark, data_dir, "offers"))


def best_price_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each price request, how many sellers offered the product at that moment, and the cheapest."""
    return market.best_prices(table(prepare(spark), data_dir, "price_requests"), table(spark, data_dir, "offers"))


def recovered_sensor_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings in malformed lines whose only faults are separators, stray white space or a decimal zero.

    Writes them to ``recovered`` and all other malformed lines, unchanged, to ``quarantine`` in ``out_dir``.
    """
    out = out_dir or job_dir(prepare(spark), "recovered_sensor_lines")
    rejected = table(spark, data_dir, "sensor_lines").where(~parsing.parse_sensor_line("value")["valid"])
    rejected = rejected.withColumn("repaired", parsing.repair_sensor_line("value"))
    rejected.where("repaired.valid").select("line_id", "repaired.id", "repaired.ts", "repaired.vc").write.parquet(f"{out}/recovered")
    rejected.where("not repaired.valid").drop("repaired").write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/recovered")
