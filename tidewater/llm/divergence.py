"""How the word use of each source differs from that of the other sources of its language.

Texts are cut into terms by one ``bytes.translate`` that lowers A-Z and blanks every other ASCII byte,
and ``bytes.split``. Each text's ``Counter`` is added up inside the task, so only one row for each term, source
and task is shuffled. Shares of terms are whole numbers of billionths, and all later steps are exact too.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import saved

#: Letters in lower case and all bytes of other characters; the rest of ASCII becomes a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))
#: Entries that a task adds up before it passes them on.
_HELD = 2_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences and documents of each term, added up within parts of each task."""

    def flushed(held):
        for (lang, source), (total, docs) in held.items():
            if total:
                size = len(total)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * size), pa.array([source] * size),
                     pa.array(list(total), pa.binary()).cast(pa.string()), pa.array(list(total.values()), pa.int64()),
                     pa.array([docs[t] for t in total], pa.int64())], ["lang", "source", "term", "n", "docs"])

    def run(batches):
        held, size = {}, 0
        for batch in batches:
            langs, sources = (batch.column(i).to_pylist() for i in range(2))
            for lang, source, text in zip(langs, sources, batch.column(2).cast(pa.binary()), strict=True):
                counts = Counter((text.as_py() or b"").translate(_LETTERS).split())
                total, docs = held.setdefault((lang, source), (Counter(), Counter()))
                before = len(total)
                total.update(counts)
                docs.update(counts.keys())
                size += len(total) - before
                if size > _HELD:
                    yield from flushed(held)
                    held, size = {}, 0
        yield from flushed(held)

    return docs.select("lang", "source", "text").mapInArrow(
        run, "lang string, source string, term string, n long, docs long")


def _share(n: str, total: str, terms: str) -> Column:
    """Smoothed share of a term that occurs ``n`` times among ``total``, in billionths."""
    return F.expr(f"1 + (1000000000BD * (cast({n} as decimal(20, 0)) + 2)) div ({total} + 2 * {terms})")


def _gap(p: Column, q: Column) -> Column:
    """Squared difference of two shares over their sum, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of a language apart.

    Terms are runs of letters and non-ASCII characters, A-Z lower-cased; a language keeps those in at least
    ``least_docs`` of its documents. Part ``pair`` has a row for each other source of the language, with the
    distance between the two; part ``term`` the ``top`` terms that the source uses more than its language does. Ranks
    go by value, then item. Missing values in any of ``text, lang, source`` count as empty text; a source
    without terms still has its pairs. Repeated rows count each time, and other columns are ignored.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    language = Window.partitionBy("lang", "term")
    counts = saved(
        term_counts(docs).repartition("lang", "term")
        .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .withColumns({"docs": F.sum("docs").over(language), "lang_n": F.sum("n").over(language)})
        .where(F.col("docs") >= least_docs).drop("docs"), "terms")

    # Of each source: all it says, how many of the terms it uses, and the share of one that it doesn't.
    terms = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    used = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("used"))
    sources = saved(
        docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(terms, "lang", "left")
        .na.fill(0, ["total", "used", "terms", "lang_total"])
        .withColumn("unused", F.when(F.col("terms") > 0, _share("0", "total", "terms")).otherwise(0)), "sources")
    shares = counts.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", _share("n", "total", "terms").alias("p"), "unused",
        _share("lang_n", "lang_total", "terms").alias("q"))
    shares = saved(shares, "shares")

    other = sources.select("lang", *(F.col(c).alias(f"other_{c}") for c in ("source", "used", "unused")))
    pairs = sources.join(other, "lang").where("source <> other_source")
    # A term's gap to a source that doesn't use it depends on its share alone, so equal shares are counted first.
    alone = (
        shares.groupBy("lang", "source", "p").agg(F.count("*").alias("n")).join(other, "lang")
        .where("source <> other_source").groupBy("lang", "source", "other_source")
        .agg(F.sum(F.col("n") * _gap(F.col("p"), F.col("other_unused"))).alias("alone")))
    # Terms that both use were counted as if only one did, and as if neither did once too few.
    p, q, p0, q0 = (F.col(c) for c in ("p", "other_p", "unused", "other_unused"))
    other_shares = shares.select("lang", "term", *(F.col(c).alias(f"other_{c}") for c in ("source", "p", "unused")))
    both = (
        shares.join(other_shares, ["lang", "term"]).where("source <> other_source")
        .groupBy("lang", "source", "other_source")
        .agg(F.sum(_gap(p, q) - _gap(p, q0) - _gap(p0, q) + _gap(p0, q0)).alias("both")))
    back = alone.select("lang", F.col("source").alias("other_source"), F.col("other_source").alias("source"),
                        F.col("alone").alias("back"))
    key = ["lang", "source", "other_source"]
    neither = F.when(F.col("terms") > 0, (F.col("terms") - F.col("used") - F.col("other_used")) * _gap(p0, q0))
    apart = pairs.join(both, key, "left").join(alone, key, "left").join(back, key, "left").select(
        "lang", "source", F.lit("pair").alias("part"), F.col("other_source").alias("item"),
        sum((F.coalesce(c, F.lit(0)) for c in map(F.col, ("both", "alone", "back"))), F.coalesce(neither, F.lit(0))).alias("value"))
    typical = shares.where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap(F.col("p"), F.col("q")).alias("value"))

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return apart.withColumn("rank", place).unionByName(typical.withColumn("rank", place).where(F.col("rank") <= top))
