"""Tables that streams keep up to date, and the history merged from all inputs.

Each job drains what has landed and returns its table. Run again with the same ``out_dir``, the streams go on
from their checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import history
from tidewater.plans.common import gauges, prepare
from tidewater.session import job_dir
from tidewater.sources.tables import table
from tidewater.streaming import boards
from tidewater.streaming.runner import finish


def sensor_silence_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alerts on sensors that sent nothing for six hours while others went on."""
    spark = prepare(spark)
    out = out_dir or job_dir(spark, "sensor_silence_alerts")
    finish(boards.silence_stream(spark, f"{data_dir}/gauge_readings.parquet", out))
    return spark.read.parquet(f"{out}/alerts").select("sensor_id", "last_ts", "alert_seq", "alerted_at")


def keyed_topic_table(spark: SparkSession, data_dir: str, out_dir: str | None = None, topic: str = "gauge-raw") -> DataFrame:
    """The latest committed value of each key of a topic, without deleted keys."""
    spark = prepare(spark)
    out = out_dir or job_dir(spark, "keyed_topic_table")
    finish(boards.topic_table_stream(spark, f"{data_dir}/relay_records.parquet", out, topic))
    rows = boards.topic_table(out).read(spark).where("value is not null")
    return rows.select("kafka_partition", "record_key", "kafka_offset", "value")


def gauge_status_board(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every registered gauge with its latest level, whether it is in alarm and how long it has been silent."""
    spark = prepare(spark)
    out = out_dir or job_dir(spark, "gauge_status_board")
    finish(boards.status_stream(spark, f"{data_dir}/gauge_readings.parquet", out))
    return boards.status_board(gauges(spark, data_dir), boards.status_table(out).read(spark))


def consolidated_reading_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every reading once with the inputs that delivered it, written to a table; malformed texts go to another."""
    spark = prepare(spark)
    out = out_dir or job_dir(spark, "consolidated_reading_history")
    texts = history.landed_texts(table(spark, data_dir, "sensor_lines"), table(spark, data_dir, "relay_records"))
    history.quarantine(texts).write.mode("overwrite").parquet(f"{out}/quarantine")
    merged = history.consolidated(table(spark, data_dir, "gauge_readings"), texts)
    merged.write.mode("overwrite").parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")
