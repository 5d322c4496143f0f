"""Console sink: results to standard output, late rows to standard error, for demos and checks."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def print_rows(df: DataFrame, stream=None, limit: int | None = None) -> None:
    """Print the rows of a batch DataFrame, or the first ``limit``, to ``stream`` (stdout by default)."""
    out = stream or sys.stdout
    for row in (df if limit is None else df.limit(limit)).toLocalIterator():
        out.write(", ".join("null" if v is None else str(v) for v in row) + "\n")
    out.flush()


def results_and_late(results: DataFrame, late: DataFrame | None = None, limit: int | None = None) -> None:
    """Results to stdout and late rows (a side output) to stderr."""
    print_rows(results, sys.stdout, limit)
    if late is not None:
        print_rows(late, sys.stderr, limit)


def console_stream(df: DataFrame, output_mode: str = "append", truncate: bool = False) -> StreamingQuery:
    """A streaming query printing each micro-batch with Spark's console sink."""
    return df.writeStream.format("console").outputMode(output_mode).option("truncate", truncate).start()
