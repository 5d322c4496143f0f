"""Run streaming queries to completion.

Sources are read with ``readStream``; every query has a checkpoint location,
so a stopped job resumes where its last committed micro-batch ended. Live
deployments use a processing-time trigger (5 s commits by default); the jobs
here also accept ``available_now`` to drain what has landed and stop.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

BATCH_COL = "_batch_id"


def stored(spark: SparkSession, path: str) -> DataFrame | None:
    """What earlier batches wrote to ``path``; None if there is no such path yet. Other read errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stream_path(path: str) -> str:
    """A path usable by a file stream source.

    Directories are used as they are; a single file becomes a glob matching
    exactly that file (file streams list a directory or a pattern).
    """
    local = path.replace("file:", "")
    if os.path.isdir(local) or path.endswith("/") or any(ch in path for ch in "*?["):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """A table's files as a stream with the table's own schema."""
    schema = spark.read.format(fmt).load(path).schema
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(stream_path(path))


def trigger_args(available_now: bool, interval: str) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": interval}


def finish(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input, then make sure it stopped."""
    try:
        query.awaitTermination(timeout_s)
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
