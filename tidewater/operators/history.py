"""One clean history of readings from typed feeds, landed lines and message-log records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parsing import parse_sensor_line
from tidewater.sources import relay

ORIGINS = ["feeds", "files", "log"]


def landed_texts(lines: DataFrame, records: DataFrame) -> DataFrame:
    """``origin, record, text, parsed`` of every landed line and committed record of the sensor topic."""
    files = lines.select(F.lit("files").alias("origin"), F.col("line_id").cast("string").alias("record"), F.col("value").alias("text"))
    log = records.where("topic = 'gauge-raw' and txn_status = 'committed'").select(
        F.lit("log").alias("origin"), F.col("record_id").alias("record"), relay.decoded("value").alias("text"))
    return files.unionByName(log).withColumn("parsed", parse_sensor_line("text"))


def quarantine(texts: DataFrame) -> DataFrame:
    """``origin, record, text`` of the malformed ones, replayed records once."""
    return texts.where("not parsed.valid").select("origin", "record", "text").distinct()


def consolidated(readings: DataFrame, texts: DataFrame) -> DataFrame:
    """Each distinct ``sensor_id, ts, vc`` once, with ``in_feeds, in_files, in_log`` for what delivered it.

    Readings without a level are skipped. Repeated deliveries and their order change nothing.
    """
    typed = readings.where("vc is not null").select("sensor_id", "ts", "vc", F.lit("feeds").alias("origin"))
    read = texts.where("parsed.valid").select(F.col("parsed.id").alias("sensor_id"), "parsed.ts", "parsed.vc", "origin")
    return typed.unionByName(read).groupBy("sensor_id", "ts", "vc").agg(
        *(F.max(F.col("origin") == origin).alias(f"in_{origin}") for origin in ORIGINS))
