"""Quality rules: simple text statistics and a log-likelihood ratio of hashed n-grams.

A text's words and word pairs are hashed into buckets. Two multinomials over the buckets, one
of trusted texts and one of the whole corpus, give each text a mean log-likelihood ratio.
Everything runs as built-in functions.
"""

from __future__ import annotations

import math
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 10_000
#: Labelled texts of either quality that the trusted multinomial and the threshold rest on.
PER_CLASS = 5000
#: Share of the trusted texts that may score below the threshold.
TRUSTED_BELOW = 0.002
_SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SPACE), "")


def _with_repeated_words(rows: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words inside three-word windows that occur twice or more, the first included.

    The arrays are columns of their own, as a lambda computes any other expression anew for each element.
    """
    words = F.col("words")
    spans = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    rows = rows.withColumn("spans", spans)
    spans = F.col("spans")
    rows = rows.withColumn("placed", F.when(
        F.size(F.array_distinct(spans)) < F.size(spans),
        F.sort_array(F.transform(spans, lambda s, i: F.struct(s.alias("s"), i.alias("i"))))))
    placed = F.col("placed")

    def same(x: Column, other: Column) -> Column:
        return F.coalesce(x.s == other.s, F.lit(False))

    starts = F.sort_array(F.transform(
        F.filter(placed, lambda x, i: same(x, F.get(placed, i - 1)) | same(x, F.get(placed, i + 1))), lambda x: x.i))
    covered = F.coalesce(_covered(starts), F.lit(0)).cast("long")
    return rows.withColumn("n_repeat_words", covered).drop("spans", "placed")


def _covered(starts: Column) -> Column:
    """Positions covered by three-word windows at the sorted ``starts``."""
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, x: F.struct((a.n + F.least(F.lit(3), x - a.last)).alias("n"), x.alias("last")), lambda a: a.n)


def statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, words`` and the counts that the simple rules use."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select("doc_id", words(F.col("text")).alias("words"),
                        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).alias("n_symbols"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))
    split = split.select(
        "doc_id", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"), F.col("n_dup_lines").cast("long").alias("n_dup_lines"))
    return _with_repeated_words(split)


def buckets(words: Column) -> Column:
    """Buckets of all words and pairs of neighbouring words; ``words`` must be a plain column."""
    pairs = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                        lambda w, i: F.pmod(F.xxhash64(w, F.get(words, i + 1)), F.lit(BUCKETS)).cast("int"))
    return F.concat(F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int")), pairs)


def likelihood_ratio(words: Column, ratios: Column) -> Column:
    """Mean log-likelihood ratio of the text's n-grams; null without words."""
    found = buckets(words)
    total = F.aggregate(found, F.lit(0.0), lambda a, b: a + F.get(ratios, b))
    return F.when(F.size(words) > 0, total / (2 * F.size(words) - 1))


def fit(docs: DataFrame, labels: DataFrame) -> tuple[Column, float]:
    """The buckets' log ratios as a constant array, and the score that a text must reach.

    All documents make the raw multinomial; up to ``PER_CLASS`` labelled of good quality, chosen by a hash of
    doc_id, make the trusted one. The threshold leaves ``TRUSTED_BELOW`` of these below it. A doc_id labelled both
    ways is not trusted.
    """
    trusted = (
        labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .where("quality = 1").orderBy(F.xxhash64("doc_id")).limit(PER_CLASS).select("doc_id", F.lit(1).alias("trusted"))
    )
    # At most PER_CLASS rows.
    marked = docs.select("doc_id", "text").join(F.broadcast(trusted), "doc_id", "left")
    counts = (
        marked.select(words(F.col("text")).alias("words"), "trusted")
        .select(F.explode(buckets(F.col("words"))).alias("bucket"), "trusted").groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count("trusted").alias("trusted")).collect()
    )
    raw, good = [1] * BUCKETS, [1] * BUCKETS
    for row in counts:
        raw[row.bucket] += row.raw
        good[row.bucket] += row.trusted
    scale = sum(raw) / sum(good)
    values = ",".join(repr(math.log(g * scale / r)) for g, r in zip(good, raw, strict=True))
    ratios = F.split(F.lit(values), ",").cast("array<double>")
    scores = (
        docs.select("doc_id", "text").join(F.broadcast(trusted), "doc_id").select(words(F.col("text")).alias("words"))
        .select(likelihood_ratio(F.col("words"), ratios).alias("score"))
    )
    return ratios, scores.agg(F.percentile("score", F.lit(TRUSTED_BELOW))).first()[0]


def rated(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): the statistics, ``base_failed``, ``kept`` and ``score``.

    ``base_failed``: under 50 words, or more than half of them in repeated three-word windows. ``kept``: passed that, and
    the mean log-likelihood ratio (``score``, null without words) reaches the threshold. Without trusted texts the
    simple rules decide alone. Null texts have no words; other columns are ignored.
    """
    ratios, least = fit(docs, labels)
    rows = statistics(docs)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        likelihood_ratio(F.col("words"), ratios).alias("score"),
    ).select("*", (~F.col("base_failed") & (F.lit(True) if least is None else F.col("score") >= least)).alias("kept")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
