"""Ordered scans per key that do not send a whole key to one task.

``Window.partitionBy(key).orderBy(seq)`` puts every row of a key into one task.
When one sensor or one feed carries a large share of all rows, that task is
the job. :class:`OrderedScan` cuts each key that holds more than about
``rows_per_chunk`` rows into contiguous runs of its position column (chunks),
runs the window inside each ``(key, chunk)``, and carries what the earlier
chunks contributed (totals, maxima, their last rows) through a small per-chunk
table that is joined back.

Cost, per scan:

* one pass over key and position when the scan is set up. It sorts a sample of
  about ``SAMPLES`` rows a chunk and cuts at every ``SAMPLES``-th, so chunks hold
  about equally many rows however unevenly the positions lie. The cuts are
  checkpointed: a task that runs again must deal its rows out as before;
* one shuffle of the rows on ``(key, chunk)``, over more tasks the more rows there are; copies of a row share key and
  chunk, so de-duplication rides on the same shuffle. Nothing is cached: the
  carried quantities and the final window read the same shuffle files where
  Spark finds their plans equal, and shuffle again otherwise;
* per carried quantity, an aggregate over the rows of keys with several chunks, a window
  over the chunk table (one row per chunk) and a join back that
  reuses the rows' partitioning. Without a key of several chunks this is left out.

Only rows of one key with equal positions stay together beyond
``rows_per_chunk``. Cold keys stay in a single chunk and out of the chunk table, which
never grows past about ``N / rows_per_chunk``, however many keys there are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

KEY = "_key"
CHUNK = "_chunk"
PRIOR_ROWS = "_prior_rows"
#: The chunk of a key that is not cut; the chunks of others count up from 0.
WHOLE = -1
#: A task sorts and de-duplicates its rows in memory, so their number must not grow with the input.
ROWS_PER_TASK = 250_000
#: A chunk goes to one task as a whole, so larger ones would fill a task beyond its share, most of all where several meet.
DEFAULT_ROWS_PER_CHUNK = ROWS_PER_TASK
#: Sampled rows per chunk; chunk sizes vary by about a seventh around the wanted one.
SAMPLES = 50
#: Cuts up to this number (8 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_CUTS = 2_000_000

_COMBINE = {"sum": F.sum, "max": F.max, "min": F.min}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_text(keys: Sequence[str]) -> Column:
    """One non-null text value per distinct key tuple, nulls included.

    Each key column becomes ``-`` when null and ``<length>:<text>``
    otherwise; the concatenation can be read back unambiguously, so distinct
    tuples never share a value. A plain text key sorts and hashes faster
    than a struct and joins without null-safe comparison. Key columns must
    have one text form per value (strings, integers, dates).
    """
    parts = []
    for k in keys:
        v = F.col(k).cast("string")
        parts.append(F.when(v.isNull(), F.lit("-")).otherwise(F.concat(F.length(v).cast("string"), F.lit(":"), v)))
    return F.concat(*parts) if parts else F.lit("")


def _whole() -> Column:
    """``WHOLE``, but not a constant: Spark would drop it from grouping and join keys, which then no longer match the
    partitioning."""
    return F.when(F.length(KEY) < 0, 0).otherwise(WHOLE).cast("long")


def _chunked(keyed: DataFrame, rows_per_chunk: int) -> tuple[DataFrame, DataFrame | None, int, float]:
    """Adds ``CHUNK``, which counts up from 0 along ``_pos`` within a key that is cut; the cuts, if any; the highest
    chunk, 0 if no key has several; and about how many rows there are."""
    rate = min(1.0, SAMPLES / rows_per_chunk)
    place = F.row_number().over(Window.partitionBy(KEY).orderBy("_pos"))
    is_cut = (F.col("_place") > 1) & ((F.col("_place") - 1) % min(SAMPLES, rows_per_chunk) == 0)
    sampled = keyed.select(KEY, "_pos").sample(rate, seed=1).withColumn("_place", place)
    n, n_cuts = sampled.agg(F.count("*"), F.count_if(is_cut)).first()
    if not n_cuts:
        return keyed.withColumn(CHUNK, _whole()), None, 0, n / rate
    cuts = sampled.where(is_cut).groupBy(KEY).agg(F.array_sort(F.collect_list("_pos")).alias("_cuts"))
    checkpoint_root(keyed.sparkSession)
    cuts = cuts.checkpoint()
    longest, total = cuts.agg(F.max(F.size("_cuts")), F.sum(F.size("_cuts"))).first()
    rows = keyed.join(F.broadcast(cuts) if total <= BROADCAST_CUTS else cuts, KEY, "left")
    # A binary search for the number of cuts at or before the position. One expression, as Spark copies those of
    # a chain of columns into each other where it filters by the last.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(longest.bit_length()))])
    passed = F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        F.get("_cuts", n + step - 1) <= F.col("_pos"), n + step).otherwise(n))
    chunk = F.when(F.col("_cuts").isNull(), WHOLE).otherwise(passed).cast("long")
    return rows.withColumn(CHUNK, chunk).drop("_cuts"), cuts, longest, n / rate


def dealt(rows: DataFrame, n_rows: float, *columns: str) -> DataFrame:
    """``rows`` by ``columns``, over so many tasks that each holds about ``ROWS_PER_TASK`` or less.

    Few rows are left to Spark, which merges small partitions.
    """
    spark = rows.sparkSession
    tasks = math.ceil(n_rows / ROWS_PER_TASK)
    if tasks <= spark.sparkContext.defaultParallelism:
        return rows.repartition(*columns)
    return rows.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *columns)


class OrderedScan:
    """Rows of ``df`` grouped by ``keys`` and ordered by ``order``.

    ``position`` is a numeric Column, non-decreasing along ``order``, whose
    values define the chunks (``seq`` for arrival order, epoch
    microseconds for times). ``distinct_on`` names a column whose equal values
    mark identical copies (rows equal in every column); one of each is kept. An empty ``keys`` scans the
    whole input in one order.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 position: str | Column | None = None, distinct_on: str | None = None,
                 rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK):
        self.keys = list(keys)
        self.order = list(order)
        pos = _col(position if position is not None else self.order[0]).cast("long")
        keyed = df.withColumn(KEY, key_text(self.keys)).withColumn("_pos", pos)
        rows, self._cuts, self.last_chunk, self._n_rows = _chunked(keyed, rows_per_chunk)
        self.split = self.last_chunk > 0
        rows = dealt(rows.drop("_pos"), self._n_rows, KEY, CHUNK)
        if distinct_on is not None:
            # Copies are identical rows: a hash distinct on the existing
            # (key, chunk) partitioning, with no sort and no extra shuffle.
            rows = rows.distinct()
        self.rows = rows

    # Window specifications -------------------------------------------------

    def window(self) -> WindowSpec:
        """Rows of one chunk in scan order."""
        return Window.partitionBy(KEY, CHUNK).orderBy(*self.order)

    def running(self) -> WindowSpec:
        """From the chunk's first row to the current row."""
        return self.window().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def before(self) -> WindowSpec:
        """From the chunk's first row to the row before the current one."""
        return self.window().rowsBetween(Window.unboundedPreceding, -1)

    def after(self) -> WindowSpec:
        """From the chunk's last row back to the row after the current one.

        Runs backwards, as Spark sums up a frame that ends with the partition anew for each row.
        """
        backwards = Window.partitionBy(KEY, CHUNK).orderBy(*[F.col(o).desc() for o in self.order])
        return backwards.rowsBetween(Window.unboundedPreceding, -1)

    # Carried state ------------------------------------------------------------

    def _cut(self, rows: DataFrame | None) -> DataFrame:
        """The rows of keys with several chunks; no others have anything to carry."""
        return (self.rows if rows is None else rows).where(F.col(CHUNK) != WHOLE)

    def prior_totals(self, rows: DataFrame | None = None, following: bool = False,
                     **aggs: tuple[Column, str]) -> DataFrame:
        """Totals of all earlier (or, with ``following``, later) chunks of a key.

        Each keyword maps a name to ``(aggregate, combine)`` where ``combine``
        is ``sum``, ``max`` or ``min`` and folds the per-chunk aggregates. The
        result has ``KEY``, ``CHUNK`` and ``prior_<name>`` (null when there is
        no earlier chunk), for keys of several chunks.
        """
        rows = self._cut(rows)
        chunks = rows.groupBy(KEY, CHUNK).agg(*[agg.alias(n) for n, (agg, _) in aggs.items()])
        frame = (Window.partitionBy(KEY).orderBy(F.col(CHUNK).desc() if following else F.col(CHUNK))
                 .rowsBetween(Window.unboundedPreceding, -1))
        return chunks.select(
            KEY, CHUNK,
            *[_COMBINE[how](n).over(frame).alias(f"prior_{n}") for n, (_, how) in aggs.items()],
        )

    def prior_rows(self, n: int, columns: Sequence[str], rows: DataFrame | None = None) -> DataFrame:
        """The last ``n`` rows of a key before each chunk, oldest first.

        Result: ``KEY``, ``CHUNK`` and ``PRIOR_ROWS``, an array of structs of
        ``columns`` (empty for a key's first chunk), for keys of several chunks. Every chunk holds at least
        one row, so the last ``n`` rows lie within the ``n`` previous chunks.
        """
        rows = self._cut(rows)
        newest_first = Window.partitionBy(KEY, CHUNK).orderBy(*[F.col(o).desc() for o in self.order])
        fields = [F.col(o).alias(f"_o{i}") for i, o in enumerate(self.order)] + [F.col(c) for c in columns]
        if n == 1:
            tail = rows.groupBy(KEY, CHUNK).agg(
                F.array(F.max_by(F.struct(*fields), F.struct(*self.order))).alias("_tail"))
        else:
            tail = (
                rows.withColumn("_r", F.row_number().over(newest_first))
                .where(F.col("_r") <= n)
                .groupBy(KEY, CHUNK)
                .agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("_tail"))
            )
        w = Window.partitionBy(KEY).orderBy(CHUNK).rowsBetween(-n, -1)
        joined = F.flatten(F.collect_list("_tail").over(w))
        last_n = F.slice(joined, F.greatest(F.size(joined) - n + 1, F.lit(1)), n)
        keep = F.transform(last_n, lambda s: F.struct(*[s[c].alias(c) for c in columns]))
        return tail.select(KEY, CHUNK, keep.alias(PRIOR_ROWS))

    def attach(self, carry: DataFrame, rows: DataFrame | None = None) -> DataFrame:
        """Join a per-chunk table from this scan onto the rows.

        Where no key is split, no chunk has earlier or later ones, so nothing is computed or joined.
        """
        rows = self.rows if rows is None else rows
        if self.split:
            rows = rows.join(carry, [KEY, CHUNK], "left")
            if PRIOR_ROWS not in carry.columns:
                return rows
            return rows.withColumn(PRIOR_ROWS, F.coalesce(PRIOR_ROWS, F.array().cast(carry.schema[PRIOR_ROWS].dataType)))
        return rows.withColumns({
            f.name: (F.array() if f.name == PRIOR_ROWS else F.lit(None)).cast(f.dataType)
            for f in carry.schema if f.name not in (KEY, CHUNK)})

    def described(self, attributes: DataFrame, rows: DataFrame | None = None, how: str = "left") -> DataFrame:
        """Join ``attributes`` (the scan's keys and what is known about each) onto the rows.

        They are joined chunk by chunk where the rows already lie. A join by key before the scan would
        put all rows of a key, and more of them the larger the input, into one task.
        """
        rows = self.rows if rows is None else rows
        known = attributes.dropna(subset=self.keys).distinct().withColumn(KEY, key_text(self.keys)).drop(*self.keys)
        if self._cuts is None:
            return rows.join(known.withColumn(CHUNK, _whole()), [KEY, CHUNK], how)
        chunks = F.when(F.col("_cuts").isNull(), F.array(F.lit(WHOLE))).otherwise(F.sequence(F.lit(0), F.size("_cuts")))
        known = known.join(self._cuts, KEY, "left").withColumn(CHUNK, F.explode(chunks.cast("array<long>"))).drop("_cuts")
        return rows.join(known, [KEY, CHUNK], how)

    def grouped(self, rows: DataFrame, columns: Sequence[str], aggs: Sequence[Column],
                merged: Sequence[Column]) -> DataFrame:
        """``rows`` aggregated by ``columns``, which include the scan's keys.

        Each chunk is aggregated by ``aggs`` where it lies. ``merged`` puts together groups that lie in several
        chunks, over more tasks the more rows there are; it gives the same columns as ``aggs``.
        """
        parts = rows.groupBy(KEY, CHUNK, *columns).agg(*aggs).drop(KEY, CHUNK)
        return dealt(parts, self._n_rows, *columns).groupBy(*columns).agg(*merged) if self.split else parts

    @staticmethod
    def finish(df: DataFrame) -> DataFrame:
        """Drop the scan's helper columns."""
        return df.drop(KEY, CHUNK, PRIOR_ROWS)


def previous_value(scan: OrderedScan, rows: DataFrame, column: str, offset: int = 1) -> Column:
    """``lag(column, offset)`` in scan order across chunk boundaries.

    ``rows`` must carry ``PRIOR_ROWS`` from :meth:`OrderedScan.prior_rows`
    with ``n >= offset``. Null where the key has fewer earlier rows.
    """
    in_chunk = F.lag(column, offset).over(scan.window())
    pos = F.row_number().over(scan.window())
    prior = F.col(PRIOR_ROWS)
    from_prior = F.when(
        F.size(prior) + pos - offset >= 1,
        F.element_at(prior, F.size(prior) + pos - offset)[column],
    )
    return F.when(pos > offset, in_chunk).otherwise(from_prior)
