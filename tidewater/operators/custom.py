"""User functions over readings: map, reduce, aggregate, window function, keyed process.

Each takes the user's logic in the cheapest form Spark can run:

* :func:`map_records` - a Column function (stays in generated code), or a
  pandas function over Arrow batches for logic Columns cannot express;
* :func:`reduce_windows` - a Column lambda folded with ``aggregate`` over each
  window's readings in seq order;
* :func:`aggregate_windows` - an accumulator of Column lambdas that is filled
  apart for each part of the input and merged;
* :func:`apply_windows` - a pandas function per key and window (any rows out);
* :func:`keyed_process` - a ``StatefulProcessor`` per key with value, list
  and map state and timers (``transformWithStateInPandas``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ["sensor_id"]


def map_records(df: DataFrame, fn: Callable[[Column], Column] | None = None,
                pandas_fn: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
                schema: str | None = None) -> DataFrame:
    """One output record per input record.

    ``fn`` receives the whole row as a struct Column and returns a struct
    Column whose fields become the output columns. ``pandas_fn`` (with
    ``schema``) maps each Arrow batch instead and must keep one row per row.
    """
    if fn is not None:
        return df.select(fn(F.struct(*df.columns)).alias("_out")).select("_out.*")
    if pandas_fn is None or schema is None:
        raise ValueError("give fn, or pandas_fn with schema")

    def batches(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            out = pandas_fn(pdf)
            if len(out) != len(pdf):
                raise ValueError("a map function must return one row per input row")
            yield out

    return df.mapInPandas(batches, schema)


def _window(time: Column, size: str) -> Column:
    return F.window(time, size).alias("_w")


def _window_cols(keys: Sequence[str]) -> list[Column]:
    return [*[F.col(k) for k in keys], F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")]


def reduce_windows(df: DataFrame, time: Column, size: str, fields: Sequence[str],
                   fn: Callable[[Column, Column], Column], keys: Sequence[str] = KEYS,
                   order: str = "seq") -> DataFrame:
    """Fold each key's window with a same-type function seeded by the first record.

    ``fn(acc, rec)`` gets two structs of ``fields`` and returns one; records
    come in ``order``. The result struct's fields become columns.
    """
    recs = F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), *fields)))
    grouped = df.groupBy(*keys, _window(time, size)).agg(recs.alias("_recs"))
    items = F.transform("_recs", lambda r: F.struct(*[r[f].alias(f) for f in fields]))
    folded = F.aggregate(F.slice(items, 2, F.size(items)), F.element_at(items, 1), fn)
    rest = [k for k in keys if k not in fields]
    return grouped.select(*_window_cols(keys), folded.alias("_r")).select(*rest, "window_start", "window_end", "_r.*")


def aggregate_windows(df: DataFrame, time: Column, size: str, value: str, zero: Column,
                      add: Callable[[Column, Column], Column], merge: Callable[[Column, Column], Column],
                      finish: Callable[[Column], Column], keys: Sequence[str] = KEYS) -> DataFrame:
    """Aggregate each key's window with an accumulator: ``zero``, ``add(acc, value)``, ``merge(acc, acc)``, ``finish(acc)``.

    Values are added up apart for each part of the input, in any order, and the accumulators merged, so that no window
    is gathered whole. Built-in aggregates do the same and should be preferred; this form is for accumulators they
    cannot express.
    """
    parts = df.withColumn("_part", F.spark_partition_id()).groupBy(*keys, _window(time, size), "_part").agg(
        F.aggregate(F.collect_list(value), zero, add).alias("_acc"))
    grouped = parts.groupBy(*keys, "_w").agg(F.collect_list("_acc").alias("_accs"))
    merged = F.aggregate(F.slice("_accs", 2, F.size("_accs")), F.element_at("_accs", 1), merge, finish)
    return grouped.select(*_window_cols(keys), merged.alias("result"))


def apply_windows(df: DataFrame, time: Column, size: str, fn: Callable[[pd.DataFrame], pd.DataFrame],
                  schema: str, keys: Sequence[str] = KEYS, per_window: bool = True) -> DataFrame:
    """Hand all readings of each key's window to ``fn`` as a pandas frame; it may emit any rows.

    With ``per_window=False`` ``fn`` instead receives frames holding many
    complete windows (never a partial one) and groups them itself, which
    avoids a Python call per window when windows are small.

    The frame carries ``window_start`` and ``window_end`` and is sorted by
    seq. Windows are short and many, so instead of one Python call per
    group, rows are hash-partitioned and sorted by ``(keys, window)`` and
    streamed through ``mapInPandas``; each Arrow batch is cut at window
    boundaries and a window that continues into the next batch is carried
    over, so memory holds one batch plus one window.
    """
    w = F.window(time, size)
    group = [*keys, "window_start"]
    framed = (df.withColumn("window_start", w.start).withColumn("window_end", w.end)
              .repartition(*group).sortWithinPartitions(*group, "seq"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = None
        for pdf in batches:
            if pending is not None:
                pdf = pd.concat([pending, pdf], ignore_index=True)
            ids = pdf.groupby(group, dropna=False, sort=False).ngroup()
            tail = ids == ids.iloc[-1]
            pending = pdf[tail]
            done = pdf[~tail]
            if not per_window:
                if len(done):
                    yield fn(done.reset_index(drop=True))
                continue
            outs = [fn(g.reset_index(drop=True)) for _, g in done.groupby(group, dropna=False, sort=False)]
            if outs:
                yield pd.concat(outs, ignore_index=True)
        if pending is not None and len(pending):
            yield fn(pending.reset_index(drop=True))

    return framed.mapInPandas(run, schema)


def keyed_process(df: DataFrame, processor, schema: str, keys: Sequence[str] = KEYS,
                  time_mode: str = "None") -> DataFrame:
    """Run a ``StatefulProcessor`` per key, batch or stream.

    The processor receives each key's rows; ``time_mode`` ``"None"`` keeps
    late rows, ``"ProcessingTime"`` or ``"EventTime"`` enable timers.
    """
    # Batch runs use the state store too; its coordinator starts with the streaming manager.
    _ = df.sparkSession.streams.active
    return df.groupBy(*keys).transformWithStateInPandas(processor, schema, "Append", time_mode)
