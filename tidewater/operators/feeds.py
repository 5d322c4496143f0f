"""Feed health: silences, late and future-stamped arrivals, idle-aware progress."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordered import DEFAULT_ROWS_PER_CHUNK, OrderedScan, previous_value


def silence_gaps(readings: DataFrame, min_gap_s: float = 900.0,
                 rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Consecutive arrivals of one feed (arrival time, then seq) more than ``min_gap_s`` apart.

    There are few feeds and each is large, so this is exactly the case the
    chunked scan exists for: every feed is split into arrival-time ranges.
    """
    rows = readings.select("seq", "source", "arrival_time")
    scan = OrderedScan(rows, ["source"], ["arrival_time", "seq"], position=F.unix_micros("arrival_time"),
                       distinct_on="seq", rows_per_chunk=rows_per_chunk)
    with_prev = scan.attach(scan.prior_rows(1, ["arrival_time"]))
    out = OrderedScan.finish(with_prev.withColumn("gap_start", previous_value(scan, with_prev, "arrival_time")))
    gap_s = (F.unix_micros("arrival_time") - F.unix_micros("gap_start")) / 1e6
    return (out.withColumn("gap_s", gap_s).where(F.col("gap_s") > min_gap_s)
            .select("source", "gap_start", F.col("arrival_time").alias("gap_end"), "gap_s"))


def late_arrivals(readings: DataFrame, late_after_s: int = 60) -> DataFrame:
    """Per feed and UTC arrival day: readings, late ones, future-stamped ones and the worst delay."""
    delay = F.unix_seconds("arrival_time") - F.col("ts")
    d = readings.withColumn("_delay", delay)
    return d.groupBy("source", F.date_trunc("day", "arrival_time").alias("day_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("_delay") > late_after_s, 1)).alias("late"),
        F.count(F.when(F.col("_delay") < 0, 1)).alias("future"),
        F.max("_delay").alias("max_delay_s"))


def idle_aware_progress(readings: DataFrame, idle_ms: int = 5000,
                        rows_per_chunk: int = 250_000) -> DataFrame:
    """Event-time progress over all feeds, ignoring feeds idle for ``idle_ms`` of processing time.

    At each reading ``r`` (seq order): a feed's maximum is the largest event
    time (``ts * 1000``) among its readings up to ``r``; the feed is active
    if one of those readings arrived less than ``idle_ms`` before ``r`` (the
    reading's own feed always is). The candidate is the smallest maximum over
    active feeds minus 1, and ``watermark_ms`` is the largest candidate so
    far. Returns ``seq``, ``source``, ``active_sources``, ``watermark_ms``.

    The input is scanned in seq-range chunks. The per-feed state entering a
    chunk (maximum event time, last arrival) comes from running maxima over
    each feed's chunks; each chunk then runs a vectorised pass over its rows.
    """
    import numpy as np
    import pandas as pd
    from pyspark.sql import Window
    from pyspark.sql import types as T

    from tidewater.operators.ordered import CHUNK, KEY, OrderedScan

    rows = readings.select("seq", "source", (F.col("ts").cast("long") * 1000).alias("_et"),
                           F.unix_micros("arrival_time").alias("_arr"))
    scan = OrderedScan(rows, [], ["seq"], distinct_on="seq", rows_per_chunk=rows_per_chunk)
    # What a feed has reached after one of its chunks holds up to and including its next one.
    reached = scan.rows.where("source is not null").groupBy(KEY, CHUNK, "source").agg(F.max("_et").alias("_et"), F.max("_arr").alias("_arr"))
    so_far = Window.partitionBy(KEY, "source").orderBy(CHUNK)
    reached = reached.select(
        KEY, "source", F.max("_et").over(so_far).alias("_et"), F.max("_arr").over(so_far).alias("_arr"),
        (F.col(CHUNK) + 1).alias("_from"), F.coalesce(F.lead(CHUNK).over(so_far), F.lit(scan.last_chunk)).alias("_to"))
    entering = (
        reached.where("_from <= _to").withColumn(CHUNK, F.explode(F.sequence("_from", "_to")))
        .groupBy(KEY, CHUNK).agg(F.collect_list(F.struct("source", "_et", "_arr")).alias("_s"))
        .select(KEY, CHUNK, F.col("_s.source").alias("_feeds"), F.col("_s._et").alias("_feed_et"), F.col("_s._arr").alias("_feed_arr")))
    seeded = scan.attach(entering)
    idle_us = idle_ms * 1000
    out_schema = T.StructType([
        T.StructField("seq", T.LongType()), T.StructField("source", T.StringType()),
        T.StructField(CHUNK, T.LongType()), T.StructField("active_sources", T.IntegerType()),
        T.StructField("_candidate", T.LongType())])

    def chunk_pass(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq")
        seed_feeds = list(pdf["_feeds"].iloc[0]) if pdf["_feeds"].iloc[0] is not None else []
        seed_et = list(pdf["_feed_et"].iloc[0]) if seed_feeds else []
        seed_arr = list(pdf["_feed_arr"].iloc[0]) if seed_feeds else []
        feeds = sorted(set(seed_feeds) | set(pdf["source"].dropna().unique()))
        src = pdf["source"].to_numpy()
        et = pdf["_et"].to_numpy(dtype=np.int64)
        arr = pdf["_arr"].to_numpy(dtype=np.int64)
        lowest = np.iinfo(np.int64).min
        max_et = np.full((len(feeds), len(pdf)), lowest, dtype=np.int64)
        last_arr = np.full((len(feeds), len(pdf)), lowest, dtype=np.int64)
        for i, f in enumerate(feeds):
            mine = src == f
            start_et = lowest
            start_arr = lowest
            if f in seed_feeds:
                j = seed_feeds.index(f)
                start_et, start_arr = int(seed_et[j]), int(seed_arr[j])
            max_et[i] = np.maximum(np.maximum.accumulate(np.where(mine, et, lowest)), start_et)
            last_arr[i] = np.maximum(np.maximum.accumulate(np.where(mine, arr, lowest)), start_arr)
        seen = last_arr != lowest
        active = seen & ((arr[None, :] - last_arr) < idle_us)
        candidate = np.where(active, max_et, np.iinfo(np.int64).max).min(axis=0) - 1
        return pd.DataFrame({"seq": pdf["seq"].to_numpy(), "source": src, CHUNK: pdf[CHUNK].to_numpy(),
                             "active_sources": active.sum(axis=0).astype(np.int32), "_candidate": candidate})

    passed = seeded.groupBy(KEY, CHUNK).applyInPandas(chunk_pass, out_schema)
    chunk_max = passed.groupBy(CHUNK).agg(F.max("_candidate").alias("_cmax"))
    before = Window.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    prior = chunk_max.select(CHUNK, F.max("_cmax").over(before).alias("_prior"))
    within = Window.partitionBy(CHUNK).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    return passed.join(prior, CHUNK, "left").select(
        "seq", "source", "active_sources",
        F.greatest(F.col("_prior"), F.max("_candidate").over(within)).alias("watermark_ms"))
