"""A keyed table that micro-batches merge their rows into.

Each batch adds a small folder of its own; now and then the folders so far are merged into one snapshot, so
the table stays about as large as its number of keys however long the stream runs. A batch that runs again
after a failure overwrites what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.streaming.runner import BATCH_COL, stored


class MergedTable:
    """``merge`` turns any rows of the table into one row a key.

    It must give the same result however the rows are split up, merged before or repeated, as
    aggregates like ``max`` and ``max_by`` over a column without ties do.
    """

    def __init__(self, path: str, merge: Callable[[DataFrame], DataFrame], batches_per_snapshot: int = 20):
        self.path, self.merge, self.every = path, merge, batches_per_snapshot
        self.outdated: list[str] = []  # written in this run, and part of the last snapshot

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the rows of a micro-batch into the table; usable with ``foreachBatch``."""
        spark, part = batch.sparkSession, f"{self.path}/batches/{BATCH_COL}={batch_id}"
        self.merge(batch).write.mode("overwrite").parquet(part)
        if batch_id and batch_id % self.every == 0:
            self._snapshot(spark, batch_id - 1)  # the batch before this one can't run again
        self.outdated.append(part)

    def _last_snapshot(self, spark: SparkSession, before: int | None) -> int | None:
        finished = stored(spark, f"{self.path}/finished")
        if finished is None:
            return None
        return finished.where(F.lit(True) if before is None else F.col(BATCH_COL) < before).agg(F.max(BATCH_COL)).first()[0]

    def _snapshot(self, spark: SparkSession, batch_id: int) -> None:
        if self._last_snapshot(spark, batch_id + 1) == batch_id:  # a batch runs again
            return
        merged = f"{self.path}/snapshots/{BATCH_COL}={batch_id}"
        self.read(spark, batch_id + 1).write.mode("overwrite").parquet(merged)
        # One small file, so the snapshot counts entirely or not at all.
        spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/finished/{BATCH_COL}={batch_id}")
        for path in self.outdated:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        self.outdated = [merged]

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """One row a key as of the last batch, or the last one ``before`` a batch; None if there is none."""
        earlier = F.lit(True) if before is None else F.col(BATCH_COL) < before
        last, parts = self._last_snapshot(spark, before), []
        if last is not None:
            parts.append(spark.read.parquet(f"{self.path}/snapshots/{BATCH_COL}={last}"))
        batches = stored(spark, f"{self.path}/batches")
        if batches is not None:
            parts.append(batches.where(earlier & (F.col(BATCH_COL) > (-1 if last is None else last))).drop(BATCH_COL))
        if not parts:
            return None
        return self.merge(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]))


_VERSION = "_version"


def _newest(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    def merge(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in keys]
        newest = F.max_by(F.struct(*rest), _VERSION).alias("_row")
        return rows.groupBy(*keys).agg(newest).select(*keys, "_row.*")

    return merge


def upsert_batches(out_path: str, keys: list[str]):
    """A ``foreachBatch`` function that keeps the newest row of each key; :func:`latest_rows` reads them."""
    table = MergedTable(out_path, _newest(keys))
    return lambda batch, batch_id: table.write(batch.withColumn(_VERSION, F.lit(batch_id).cast("long")), batch_id)


def latest_rows(spark: SparkSession, out_path: str, keys: list[str]) -> DataFrame:
    """The newest row of each key from a table written by :func:`upsert_batches`."""
    return MergedTable(out_path, _newest(keys)).read(spark).drop(_VERSION)
