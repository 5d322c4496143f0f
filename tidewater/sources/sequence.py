"""Generated records ``number_0`` .. ``number_(n-1)`` from an index range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def numbered(spark: SparkSession, n: int, prefix: str = "number_") -> DataFrame:
    """Rows ``(i, value)`` for ``i`` in ``0..n-1``; ``range`` splits indexes across tasks exactly once."""
    return spark.range(n).select(F.col("id").alias("i"), F.concat(F.lit(prefix), F.col("id").cast("string")).alias("value"))


def numbered_stream(spark: SparkSession, n: int, rows_per_second: int = 10, prefix: str = "number_") -> DataFrame:
    """The same records as a rate-limited stream; values stop at ``n - 1``.

    The rate source numbers rows 0, 1, 2, ... without gaps; the caller stops
    the query once ``n`` rows have been written.
    """
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.where(F.col("value") < n).select(
        F.col("value").alias("i"), F.concat(F.lit(prefix), F.col("value").cast("string")).alias("value"))


def run_numbered_stream(spark: SparkSession, n: int, out: str, rows_per_second: int = 10,
                        timeout_s: float | None = None, poll_s: float = 0.5) -> DataFrame:
    """Write ``number_0`` .. ``number_(n-1)`` to ``out/table`` as a rate-limited stream, then stop.

    The rate source never ends by itself; the query is stopped once its
    committed progress shows all ``n`` indexes written (later rate rows are
    filtered out), and the table is read back. Raises TimeoutError if that
    takes longer than ``timeout_s``.
    """
    import time

    q = (numbered_stream(spark, n, rows_per_second).writeStream.format("parquet")
         .option("checkpointLocation", f"{out}/_checkpoint").trigger(processingTime="1 second")
         .start(f"{out}/table"))
    deadline = time.monotonic() + (timeout_s or float("inf"))
    try:
        while time.monotonic() < deadline:
            progress = q.lastProgress
            if progress and progress["sources"] and progress["sources"][0].get("endOffset") is not None:
                written = spark.read.parquet(f"{out}/table").count() if _has_files(spark, out) else 0
                if written >= n:
                    break
            time.sleep(poll_s)
        else:
            raise TimeoutError(f"fewer than {n} records after {timeout_s} s")
    finally:
        q.stop()
    return spark.read.parquet(f"{out}/table")


def _has_files(spark: SparkSession, out: str) -> bool:
    try:
        spark.read.parquet(f"{out}/table").schema
        return True
    except Exception:  # nothing committed yet
        return False
