"""Intermediate results in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tidewater.session import checkpoint_root

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_path(spark, name: str) -> str:
    """A new path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Cuts the lineage at a copy that outlives any executor.
    """
    return _written(df, shared_path(df.sparkSession, name))


@contextmanager
def briefly_saved(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """As :func:`saved`, for the length of a ``with`` block; the copy is removed at its end."""
    spark = df.sparkSession
    path = shared_path(spark, name)
    try:
        yield _written(df, path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` read back from ``path``. The shuffle files of the write are removed at its end.

    Nothing reads them again, and Spark would keep them until the driver happens to collect garbage.
    """
    spark = df.sparkSession
    before = spark.conf.get(_REMOVE_SHUFFLES)
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
