"""Readings joined to the gauge registry.

A reading belongs to the gauge whose ``gauge_id`` equals its ``sensor_id``
exactly (no trimming or case folding). Joins are plain equi-joins: Spark
broadcasts the registry side only when its measured size is below
``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-plans on actual sizes),
and otherwise shuffles both sides, splitting a hot sensor's partition with
the skew-join rule. Wherever the result allows it, readings are aggregated
first so the join sees one row per gauge and period instead of one per
reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordered import DEFAULT_ROWS_PER_CHUNK, OrderedScan, previous_value


def attributes(gauges: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the registry by ``sensor_id``."""
    return gauges.select(F.col("gauge_id").alias("sensor_id"), *columns)


def with_gauge(readings: DataFrame, gauges: DataFrame, *columns: str) -> DataFrame:
    """Inner join readings to gauge attributes; unknown sensors drop out."""
    return readings.join(attributes(gauges, *columns), "sensor_id", "inner")


def daily_report(readings: DataFrame, gauges: DataFrame) -> DataFrame:
    """Per gauge and UTC day: basin, station, count, mean and peak level, readings at alert."""
    day = F.timestamp_seconds(F.floor(F.col("ts") / 86400) * 86400)
    leveled = with_gauge(readings.select("sensor_id", "ts", "vc"), gauges, "alert_level")
    at_alert = F.when(F.col("alert_level").isNotNull(), (F.col("vc") >= F.col("alert_level")).cast("int"))
    daily = leveled.groupBy(F.col("sensor_id").alias("gauge_id"), day.alias("day_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("vc").alias("avg_vc"), F.max("vc").alias("max_vc"),
        F.sum(at_alert).cast("long").alias("at_alert"))
    return daily.join(gauges.select("gauge_id", "basin", "station_name"), "gauge_id", "inner").select(
        "gauge_id", "day_start", "basin", "station_name", "readings", "avg_vc", "max_vc", "at_alert")


def basin_hourly(readings: DataFrame, gauges: DataFrame) -> DataFrame:
    """Hourly level statistics per basin; pre-aggregated per gauge and hour before the join."""
    hour = F.timestamp_seconds(F.floor(F.col("ts") / 3600) * 3600)
    per_gauge = readings.groupBy("sensor_id", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("vc").cast("long")).alias("_s"), F.max("vc").alias("_m"))
    joined = with_gauge(per_gauge, gauges, "basin")
    return joined.groupBy("basin", "hour_start").agg(
        F.sum("_n").alias("readings"), F.count(F.lit(1)).alias("gauges"),
        (F.sum("_s") / F.sum("_n")).alias("avg_vc"), F.max("_m").alias("max_vc"))


def orphan_ids(readings: DataFrame, gauges: DataFrame) -> DataFrame:
    """Sensor ids (null included) that match no gauge, with count and seq span.

    Aggregated per id first, so the anti-join sees one row per distinct id.
    """
    per_id = readings.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    known = gauges.select(F.col("gauge_id").alias("sensor_id"))
    return per_id.join(known, "sensor_id", "left_anti")


def reporting_gaps(readings: DataFrame, gauges: DataFrame, factor: int = 3,
                   rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Consecutive readings of a gauge (ts, then seq order) further apart than ``factor`` x its interval."""
    scan = OrderedScan(readings.select("seq", "sensor_id", "ts"), ["sensor_id"], ["ts", "seq"], position="ts",
                       distinct_on="seq", rows_per_chunk=rows_per_chunk)
    intervals = attributes(gauges, "report_interval_s").where(F.col("report_interval_s").isNotNull())
    with_prev = scan.described(intervals, scan.attach(scan.prior_rows(1, ["ts"])), "inner")
    prev_ts = previous_value(scan, with_prev, "ts")
    out = with_prev.withColumn("gap_start_ts", prev_ts)
    out = OrderedScan.finish(out).where(
        (F.col("ts") - F.col("gap_start_ts")) > F.col("report_interval_s").cast("long") * factor)
    return out.select(F.col("sensor_id").alias("gauge_id"), "gap_start_ts", F.col("ts").alias("gap_end_ts"),
                      (F.col("ts") - F.col("gap_start_ts")).alias("gap_s"))


# Characters that stand in for "-" in hand-typed or re-encoded gauge codes:
# hyphen, non-breaking hyphen, figure dash, en dash, em dash, minus sign.
DASH_VARIANTS = "‐‑‒–—−"


def normalized_id(col: str = "sensor_id"):
    """A gauge code with dash variants as '-', no-break spaces as spaces, trimmed and upper-cased."""
    c = F.translate(F.col(col), DASH_VARIANTS, "-" * len(DASH_VARIANTS))
    c = F.regexp_replace(c, "\u00a0", " ")
    return F.upper(F.trim(c))


def orphan_candidates(readings: DataFrame, gauges: DataFrame) -> DataFrame:
    """Orphan ids with the registered gauge they match once normalised (null if none).

    Readings are aggregated per id before either join, so the joins see one
    row per distinct id.
    """
    orphans = orphan_ids(readings, gauges).where(F.col("sensor_id").isNotNull())
    known = gauges.select(F.col("gauge_id").alias("candidate_gauge_id"))
    return (orphans.withColumn("_norm", normalized_id())
            .join(known, F.col("_norm") == F.col("candidate_gauge_id"), "left")
            .select("sensor_id", "candidate_gauge_id", "readings"))


def basin_alarm_hours(readings: DataFrame, gauges: DataFrame) -> DataFrame:
    """Per basin and UTC hour: gauges reporting, and how many reached their alert level.

    Readings are reduced to one row per gauge and hour (max level) before the
    basin join; gauges without an alert level count as reporting only.
    """
    hour = F.timestamp_seconds(F.floor(F.col("ts") / 3600) * 3600)
    per_gauge = readings.groupBy("sensor_id", hour.alias("hour_start")).agg(F.max("vc").alias("_peak"))
    joined = with_gauge(per_gauge, gauges, "basin", "alert_level")
    return joined.groupBy("basin", "hour_start").agg(
        F.count(F.lit(1)).alias("gauges_reporting"),
        F.count(F.when(F.col("_peak") >= F.col("alert_level"), 1)).alias("gauges_at_alert"))
