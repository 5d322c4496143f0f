"""Read the gauge tables and normalise sensor readings.

Readings are delivered at least once: a redelivery is an identical copy of an
earlier row with the same ``seq``. Most jobs want each ``seq`` once and skip
rows without a level; :func:`readings` does both before anything else shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

READING_COLUMNS = ["seq", "sensor_id", "ts", "vc", "arrival_time", "source"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder laid out as ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` where equal keys mark identical copies.

    Copies are identical in every column, so a plain ``distinct`` over the
    projected columns keeps the same rows as ``dropDuplicates([key])``, but
    plans a hash aggregate (``dropDuplicates`` keeps ``first`` of each
    string column, which falls back to sorting the whole input). The partial
    aggregate drops copies within a split before the shuffle, and the
    exchange hashes rows that are unique per ``key``, so nothing is hot.
    """
    return df.distinct()


def readings(df: DataFrame, columns: list[str] | None = None,
             keep_null_vc: bool = False) -> DataFrame:
    """Each ``seq`` once, optionally skipping rows with a null level.

    The null filter runs before the de-duplication (copies are identical, so
    either order gives the same rows) so that fewer rows are shuffled.
    Only ``columns`` are carried through the shuffle.
    """
    cols = columns or READING_COLUMNS
    if "seq" not in cols:
        cols = ["seq", *cols]
    if not keep_null_vc:
        df = df.where(F.col("vc").isNotNull())
    return distinct_by(df.select(*cols), "seq")


def gauge_readings(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
                   keep_null_vc: bool = False) -> DataFrame:
    """De-duplicated readings straight from ``gauge_readings``."""
    return readings(table(spark, data_dir, "gauge_readings"), columns, keep_null_vc)


def event_time(ts: str | Column = "ts") -> Column:
    """Event time as a timestamp from epoch seconds (64-bit, no overflow)."""
    return F.timestamp_seconds(F.col(ts) if isinstance(ts, str) else ts)


def epoch_ms(ts: str | Column = "ts") -> Column:
    """Event time in epoch milliseconds, widened before multiplying."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c.cast("bigint") * F.lit(1000)


def day_start(ts: str | Column = "ts") -> Column:
    """Midnight UTC of the day holding ``ts`` seconds."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(c / 86400) * 86400)


def hour_start(ts: str | Column = "ts") -> Column:
    """Start of the UTC hour holding ``ts`` seconds."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(c / 3600) * 3600)
