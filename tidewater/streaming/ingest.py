"""Landed sensor lines into a readings table and a quarantine table, continuously.

The file source's checkpoint records which files were read, so a restarted
job skips files already ingested. Each micro-batch writes its valid readings
and its malformed lines under its batch id; a replayed batch rewrites the
same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources import text
from tidewater.streaming.runner import BATCH_COL, trigger_args


def ingest_stream(lines: DataFrame, out: str, available_now: bool = True, interval: str = "10 seconds"):
    """Parse a stream of lines (``line_id, source_file, line_no, value``) into two tables."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = text.parsed(batch).persist()
        try:
            text.valid_readings(parsed).write.mode("overwrite").parquet(f"{out}/readings/{BATCH_COL}={batch_id}")
            text.quarantined(parsed).write.mode("overwrite").parquet(f"{out}/quarantine/{BATCH_COL}={batch_id}")
        finally:
            parsed.unpersist()

    return (lines.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(**trigger_args(available_now, interval)).start())


def ingested(spark: SparkSession, out: str, table: str = "readings") -> DataFrame:
    return spark.read.parquet(f"{out}/{table}").drop(BATCH_COL)
