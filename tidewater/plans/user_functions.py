"""Jobs that exercise the user-function surface with small example functions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.formatting import reading_text
from tidewater.operators import custom
from tidewater.operators.processors import JUMP_ALERT_SCHEMA, JumpAlertProcessor
from tidewater.plans.common import distinct_readings
from tidewater.session import ship_package

COLS = ["seq", "sensor_id", "ts", "vc", "arrival_time"]


def to_metres(r):
    """Example map function: a reading as its text and its level in metres."""
    return F.struct(r["seq"].alias("seq"), r["sensor_id"].alias("sensor_id"),
                    reading_text(r["sensor_id"], r["ts"], r["vc"]).alias("record"),
                    (r["vc"] / 100.0).alias("level_m"))


def custom_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading mapped by a user function to its text and level in metres."""
    return custom.map_records(distinct_readings(spark, data_dir, COLS), to_metres)


def last_ts_and_sum(acc, rec):
    """Example reduce: keep the id, take the later record's ts, add the levels."""
    return F.struct(acc["sensor_id"].alias("sensor_id"), rec["ts"].alias("ts"),
                    (acc["vc"] + rec["vc"]).alias("vc"))


def custom_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's 5 s processing-time window folded with a user reduce function."""
    df = distinct_readings(spark, data_dir, COLS).withColumn("vc", F.col("vc").cast("long"))
    return custom.reduce_windows(df, F.col("arrival_time"), "5 seconds", ["sensor_id", "ts", "vc"],
                                 last_ts_and_sum)


def custom_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's 5 s window mean level from a user (sum, count) accumulator."""
    df = distinct_readings(spark, data_dir, COLS)
    zero = F.struct(F.lit(0).cast("long").alias("s"), F.lit(0).cast("long").alias("n"))
    out = custom.aggregate_windows(
        df, F.col("arrival_time"), "5 seconds", "vc", zero,
        lambda acc, v: F.struct((acc["s"] + v).alias("s"), (acc["n"] + 1).alias("n")),
        lambda a, b: F.struct((a["s"] + b["s"]).alias("s"), (a["n"] + b["n"]).alias("n")),
        lambda acc: acc["s"] / acc["n"])
    return out.withColumnRenamed("result", "avg_vc")


def above_window_mean(pdf: pd.DataFrame) -> pd.DataFrame:
    """Example window function: the readings of each window above the window's mean level.

    Receives whole windows (possibly many at once) and groups them itself.
    """
    mean = pdf.groupby(["sensor_id", "window_start"], dropna=False)["vc"].transform("mean")
    out = pdf.assign(window_mean=mean.astype(float))
    return out.loc[out["vc"] > out["window_mean"], ["sensor_id", "window_start", "seq", "vc", "window_mean"]]


def custom_window_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 5 s window, a user pandas function emits the readings above the window mean."""
    ship_package(spark)
    df = distinct_readings(spark, data_dir, COLS)
    return custom.apply_windows(df, F.col("arrival_time"), "5 seconds", above_window_mean,
                                "sensor_id STRING, window_start TIMESTAMP, seq BIGINT, vc INT, window_mean DOUBLE",
                                per_window=False)


def custom_keyed_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user keyed process with value state (the jump alert) run per sensor."""
    ship_package(spark)
    df = distinct_readings(spark, data_dir, ["seq", "sensor_id", "vc"])
    return custom.keyed_process(df, JumpAlertProcessor(), JUMP_ALERT_SCHEMA)
