"""File sinks: hourly bucket folders of text or columnar files.

Spark's file sink commits the files of a micro-batch in its metadata log at
the checkpoint, so readers of the folder see each record once even after a
restart. Buckets are formatted ``yyyy-MM-dd HH`` in the session time zone
(UTC). Files roll by row count (``maxRecordsPerFile``) and at every trigger
(10 s by default); byte-size rolling and custom file names are not offered
by Spark's writer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.streaming.runner import trigger_args

BUCKET_FORMAT = "yyyy-MM-dd HH"


def hour_bucket(time: Column) -> Column:
    return F.date_format(time, BUCKET_FORMAT)


def write_bucketed_text(df: DataFrame, line: Column, time: Column, path: str, checkpoint: str,
                        available_now: bool = True, interval: str = "10 seconds",
                        max_records_per_file: int = 100_000, writers_per_bucket: int = 2) -> StreamingQuery:
    """Stream text lines into ``bucket=<yyyy-MM-dd HH>`` folders.

    As for columnar folders, each micro-batch writes at most
    ``writers_per_bucket`` files per hour folder.
    """
    out = df.select(line.alias("value"), hour_bucket(time).alias("bucket"))
    out = out.repartition("bucket", F.pmod(F.hash("value"), F.lit(writers_per_bucket)))
    return (out.writeStream.format("text").partitionBy("bucket").option("checkpointLocation", checkpoint)
            .option("maxRecordsPerFile", max_records_per_file)
            .trigger(**trigger_args(available_now, interval)).start(path))


def read_bucketed_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines and their bucket folder, as a reader of the output finds them."""
    return spark.read.schema("value STRING, bucket STRING").text(path).select("bucket", F.col("value").alias("line"))


def write_bucketed_columnar(df: DataFrame, time: Column, path: str, checkpoint: str, fmt: str = "parquet",
                            available_now: bool = True, interval: str = "10 seconds",
                            writers_per_bucket: int = 2, spread: Column | None = None) -> StreamingQuery:
    """Stream rows into hourly ``bucket=`` folders of a columnar format.

    Rows are hash-partitioned by bucket and ``spread`` modulo
    ``writers_per_bucket`` (default: a hash of all columns), so each
    micro-batch writes at most that many files per hour folder while a busy
    hour is still written by several tasks.
    """
    out = df.withColumn("bucket", hour_bucket(time))
    salt = F.pmod(spread if spread is not None else F.hash(*df.columns), F.lit(writers_per_bucket))
    out = out.repartition("bucket", salt)
    return (out.writeStream.format(fmt).partitionBy("bucket").option("checkpointLocation", checkpoint)
            .trigger(**trigger_args(available_now, interval)).start(path))


class RollingLogWriter:
    """A ``foreachBatch`` writer of hourly folders of rolling ``du_*.log`` text files.

    Lines are hash-partitioned by bucket (and a small spread, so a busy hour
    still has several writers); each task writes its lines per bucket into
    ``<root>/<bucket>/`` and starts
    a new file once the current one reaches ``max_bytes`` (1 MiB by
    default); the trigger interval (10 s) closes files too. Files are written
    as ``.inprogress`` and renamed when the task finishes, and the
    micro-batch commits after every task has, so readers of ``du_*.log``
    see committed output only. Names are fixed by batch, partition and part
    number, so a replayed batch overwrites its own files instead of adding
    lines. Uses Python's file API: ``root`` must be mounted on every executor.
    """

    def __init__(self, root: str, max_bytes: int = 1 << 20, prefix: str = "du_", suffix: str = ".log",
                 writers_per_bucket: int = 2):
        self.root = root.replace("file:", "")
        self.max_bytes = max_bytes
        self.writers_per_bucket = writers_per_bucket
        self.prefix = prefix
        self.suffix = suffix

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        root, max_bytes, prefix, suffix = self.root, self.max_bytes, self.prefix, self.suffix

        def write_partition(index, rows):
            import os

            open_files = {}
            finished = []

            def target(bucket, part):
                folder = os.path.join(root, bucket)
                os.makedirs(folder, exist_ok=True)
                return os.path.join(folder, f"{prefix}{batch_id:06d}-{index:05d}-{part:04d}{suffix}")

            for row in rows:
                bucket, line = row[0], row[1]
                data = (line + "\n").encode("utf-8")
                state = open_files.get(bucket)
                if state is None or (state[2] > 0 and state[2] + len(data) > max_bytes):
                    part = 0 if state is None else state[3] + 1
                    if state is not None:
                        state[0].close()
                        finished.append(state[1])
                    final = target(bucket, part)
                    state = [open(final + ".inprogress", "wb"), final, 0, part]
                    open_files[bucket] = state
                state[0].write(data)
                state[2] += len(data)
            for state in open_files.values():
                state[0].close()
                finished.append(state[1])
            for final in finished:
                os.replace(final + ".inprogress", final)
            return iter([len(finished)])

        # At most ``writers_per_bucket`` tasks write into each hour folder.
        spread = F.pmod(F.hash("value"), F.lit(self.writers_per_bucket))
        rows = batch.select("bucket", "value").repartition("bucket", spread).sortWithinPartitions("bucket")
        rows.rdd.mapPartitionsWithIndex(write_partition).count()


def write_rolling_logs(df: DataFrame, line: Column, time: Column, root: str, checkpoint: str,
                       available_now: bool = True, interval: str = "10 seconds",
                       max_bytes: int = 1 << 20) -> StreamingQuery:
    """Stream lines into ``<root>/<yyyy-MM-dd HH>/du_*.log`` files rolled at ``max_bytes``."""
    out = df.select(line.alias("value"), hour_bucket(time).alias("bucket"))
    return (out.writeStream.foreachBatch(RollingLogWriter(root, max_bytes)).option("checkpointLocation", checkpoint)
            .trigger(**trigger_args(available_now, interval)).start())


def read_rolling_logs(spark: SparkSession, root: str) -> DataFrame:
    """Committed lines of :func:`write_rolling_logs` with their bucket folder."""
    lines = spark.read.schema("value STRING").text(f"{root}/*/du_*.log")
    folder = F.element_at(F.split(F.input_file_name(), "/"), -2)
    return lines.select(F.regexp_replace(folder, "%20", " ").alias("bucket"), F.col("value").alias("line"))
