"""Per-sensor state jobs: alerts, running statistics, top-k, histograms, routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.formatting import jump_alert_message, top3_message
from tidewater.operators import running
from tidewater.operators.registry import attributes
from tidewater.plans.common import distinct_readings, gauges, prepare, raw_readings
from tidewater.session import job_dir, ship_package
from tidewater.streaming.counting import counter_stream, counts
from tidewater.streaming.keyed import jump_alert_stream
from tidewater.streaming.runner import finish, stream_table


def _raw(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return raw_readings(spark, data_dir).select(*(cols or ("seq", "sensor_id", "ts", "vc")))


def jump_alert_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings whose level moved by more than 10 from the sensor's previous one.

    Runs as a stream over the readings table with the previous level in keyed
    state, draining what has landed; the same alerts come from the chunked
    batch operator :func:`tidewater.operators.running.jump_alerts`.
    """
    ship_package(spark)
    out = out_dir or job_dir(spark, "jump_alert_job")
    finish(jump_alert_stream(prepare(spark), f"{data_dir.rstrip('/')}/gauge_readings.parquet", out))
    return spark.read.parquet(f"{out}/table")


def daily_jump_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jump alerts per sensor and UTC day, with the largest jump."""
    return running.daily_jump_counts(running.jump_alerts(_raw(spark, data_dir)))


def format_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jump alerts rendered as alert message lines."""
    alerts = running.jump_alerts(_raw(spark, data_dir, "seq", "sensor_id", "vc"))
    return alerts.select("seq", jump_alert_message().alias("message"))


def running_top3_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each reading, the sensor's three highest levels so far."""
    ship_package(spark)
    return running.running_top_k(_raw(spark, data_dir, "seq", "sensor_id", "vc"), k=3)


def format_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running top-three list rendered as a text line."""
    return running_top3_job(spark, data_dir).select("seq", top3_message().alias("message"))


def value_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each reading, how often the sensor has seen this exact level."""
    return running.value_counts_so_far(_raw(spark, data_dir, "seq", "sensor_id", "vc"))


def value_histogram_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count of each distinct level per sensor."""
    return running.value_histogram(distinct_readings(spark, data_dir, ["seq", "sensor_id", "vc"]))


def running_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative level per sensor after each reading."""
    return running.running_sum(_raw(spark, data_dir, "seq", "sensor_id", "vc"))


def running_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative mean level per sensor after each reading."""
    return running.running_average(_raw(spark, data_dir, "seq", "sensor_id", "vc"))


def previous_value_ttl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previous level unless written 5 s or more of processing time ago."""
    return running.previous_value_ttl(_raw(spark, data_dir, "seq", "sensor_id", "vc", "arrival_time"))


def top_k_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's three highest readings overall, ranked."""
    return running.top_k_per_key(distinct_readings(spark, data_dir, ["seq", "sensor_id", "vc"]), k=3)


def record_counter_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct seq numbered in global arrival order (null ids and levels included).

    Runs as a stream whose count continues from the stored total after a
    restart; each micro-batch is numbered by the chunked global scan.
    """
    out = out_dir or job_dir(spark, "record_counter_job")
    rows = stream_table(prepare(spark), f"{data_dir.rstrip('/')}/gauge_readings.parquet")
    finish(counter_stream(spark, rows, out))
    return counts(spark, out)


def filter_above_threshold(spark: SparkSession, data_dir: str, threshold: int = 0) -> DataFrame:
    """Readings with a level strictly above ``threshold``."""
    df = raw_readings(spark, data_dir).where(F.col("vc") > threshold).select("seq", "sensor_id", "ts", "vc")
    return df.distinct()


def route_by_modulo(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Each reading's output partition ``pmod(vc, n)``, physically partitioned by it.

    ``repartitionById`` uses the value itself as the partition id, so each
    part owns exactly one output partition.
    """
    df = distinct_readings(spark, data_dir, ["seq", "vc"])
    routed = df.select("seq", F.pmod(F.col("vc"), F.lit(n)).cast("int").alias("part"))
    return routed.repartitionById(n, "part")


def alarm_context_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """At each reading at or above its gauge's alert level, the sensor's last five levels."""
    fire = F.coalesce(F.col("vc") >= F.col("alert_level"), F.lit(False))
    out = running.last_n_when(_raw(spark, data_dir, "seq", "sensor_id", "vc"), fire, n=5,
                              attributes=attributes(gauges(spark, data_dir), "alert_level"))
    return out.select("seq", "sensor_id", "vc", "alert_level", "last5")


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of readings at or above the gauge's alert level."""
    levels = attributes(gauges(spark, data_dir), "alert_level").where(F.col("alert_level").isNotNull())
    out = running.runs_at_or_above(_raw(spark, data_dir), attributes=levels)
    return out.select(F.col("sensor_id").alias("gauge_id"), "first_seq", "last_seq", "readings", "peak_vc",
                      "start_ts", "end_ts")
