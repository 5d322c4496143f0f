"""JDBC sink: batched inserts into a database table.

Spark's JDBC writer inserts each partition in one transaction with batches
of ``batchsize`` statements, so a retried task rolls back its partial insert
instead of duplicating rows. For streams, each micro-batch is written by
``foreachBatch`` at a 3 s trigger and retried a bounded number of times.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, batch_size: int = 100, driver: str | None = None,
                mode: str = "append") -> None:
    props = {"batchsize": str(batch_size), "isolationLevel": "READ_COMMITTED"}
    if driver:
        props["driver"] = driver
    df.write.jdbc(url, table, mode=mode, properties=props)


def read_table(spark: SparkSession, url: str, table: str, driver: str | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties={"driver": driver} if driver else {})


def batch_writer(url: str, table: str, batch_size: int = 100, retries: int = 2, driver: str | None = None,
                 backoff_s: float = 1.0):
    """A ``foreachBatch`` function writing each micro-batch, retrying a failed batch ``retries`` times."""

    def write(batch: DataFrame, batch_id: int) -> None:
        for attempt in range(retries + 1):
            try:
                write_table(batch, url, table, batch_size, driver)
                return
            except Exception:
                if attempt == retries:
                    raise
                time.sleep(backoff_s * (attempt + 1))

    return write
