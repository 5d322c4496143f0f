"""Checks of delivered levels against the gauge registry and their neighbours in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.ordered import CHUNK, DEFAULT_ROWS_PER_CHUNK, KEY, OrderedScan

#: The level that a broken sensor sends.
FAULT = 2147483647


def judged(readings: DataFrame, gauges: DataFrame, jump: int = 10, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """``seq, sensor_id, ts, vc, status`` of every reading, delivered twice or not.

    ``status`` is the first that applies: ``unknown_sensor`` (not in the registry, letter for letter), ``no_level``,
    ``fault``, ``spike`` (more than ``jump`` above or below both neighbours by event time) or ``valid``. Readings with
    one of the first three are nobody's neighbours.
    """
    known = gauges.select(F.col("gauge_id").alias("sensor_id"), F.lit(True).alias("known")).distinct()
    rows = readings.select("seq", "sensor_id", "ts", "vc").join(known, "sensor_id", "left")
    rows = rows.withColumn("status", F.when(F.col("known").isNull(), "unknown_sensor").when(F.col("vc").isNull(), "no_level")
                           .when(F.col("vc") == FAULT, "fault")).select("seq", "sensor_id", "ts", "vc", "status")

    # Copies are removed by the scan's own shuffle.
    scan = OrderedScan(rows.where("status is null").drop("status"), ["sensor_id"], ["ts", "seq"], distinct_on="seq",
                       rows_per_chunk=rows_per_chunk)
    place, along = F.struct("ts", "seq", "vc"), Window.partitionBy(KEY).orderBy(CHUNK)
    ends = scan.rows.groupBy(KEY, CHUNK).agg(F.min(place).alias("first"), F.max(place).alias("last"))
    levels = scan.attach(ends.select(KEY, CHUNK, F.lag("last").over(along).alias("previous"), F.lead("first").over(along).alias("next")))
    level = F.col("vc").cast("long")
    before = level - F.coalesce(F.lag("vc").over(scan.window()), F.col("previous.vc"))
    after = level - F.coalesce(F.lead("vc").over(scan.window()), F.col("next.vc"))
    spike = (F.least(before, after) > jump) | (F.greatest(before, after) < -jump)
    alone = before.isNull() | after.isNull()
    levels = levels.withColumn("status", F.when(~alone & spike, "spike").otherwise("valid"))
    return levels.select(*rows.columns).unionByName(rows.where("status is not null").distinct())
