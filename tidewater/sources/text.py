"""Landed text files: one record per line, read once, and their parsing.

Files are read with a fixed one-column schema (``value STRING``); nothing is
trimmed or dropped. :func:`ingest` splits lines into valid readings and a
quarantine that keeps the original text, so valid plus quarantined lines are
all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import parse_sensor_line

LINE_SCHEMA = "value STRING"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` with their file name, unchanged: only a line feed ends a line."""
    return (spark.read.schema(LINE_SCHEMA).text(path, lineSep="\n")
            .withColumn("source_file", F.input_file_name()))


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files under ``path`` as a stream of lines; a checkpoint records which were read."""
    reader = spark.readStream.schema(LINE_SCHEMA).format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).withColumn("source_file", F.input_file_name())


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket as an unbounded stream (not replayable; for demos)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def parsed(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines with the parse result: ``valid``, ``id``, ``ts``, ``vc``, ``event_time``."""
    p = parse_sensor_line(value)
    return (lines.withColumn("_p", p)
            .withColumn("valid", F.col("_p.valid")).withColumn("id", F.col("_p.id"))
            .withColumn("ts", F.col("_p.ts")).withColumn("vc", F.col("_p.vc"))
            .withColumn("event_time", F.timestamp_seconds("ts")).drop("_p"))


def valid_readings(parsed_lines: DataFrame, key: str = "line_id") -> DataFrame:
    return parsed_lines.where(F.col("valid")).select(key, "id", "ts", "vc", "event_time")


def quarantined(parsed_lines: DataFrame, *columns: str) -> DataFrame:
    cols = columns or ("line_id", "source_file", "line_no", "value")
    return parsed_lines.where(~F.col("valid")).select(*cols)
