"""Toxicity scores from two class-conditional Kneser-Ney models of spelling.

One model is fitted on texts labelled toxic, one on the others, both over the characters of
words. Each spelling's highest-order counts belong to its class; where they run out, both
fall back on the same continuation counts, so rare spellings weigh alike in both. A passage is
judged by the difference of its log-likelihoods per word, a text by its most toxic passage.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 5
DISCOUNT = 0.75
#: Words of a passage.
PASSAGE = 3
#: Labelled texts of each class that the models are fitted on, chosen by a hash of doc_id.
PER_CLASS = 4000
_REMEMBERED = 400_000
_WORD = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> list[str]:
    return _WORD.findall(text.lower()) if text else []


class Spelling(dict):
    """The two models; ``counts`` maps a word to how often (ordinary, toxic) texts hold it.

    As a dictionary it remembers the ratios of words.
    """

    def __init__(self, counts: dict[str, tuple[int, int]], order: int = ORDER):
        super().__init__()
        self.order = order
        self.top = (Counter(), Counter())
        follow = {}
        for word, seen in counts.items():
            padded = "\x02" * (order - 1) + word + "\x03"
            for i in range(len(padded) - order + 1):
                gram = padded[i : i + order]
                for kind in (0, 1):
                    if seen[kind]:
                        self.top[kind][gram] += seen[kind]
        # Shared continuation counts: in how many distinct longer spellings a shorter one occurs.
        grams = set(chain(*self.top))
        self.lower, self.lower_total, self.lower_kinds = Counter(), Counter(), Counter()
        while grams and len(next(iter(grams))) > 1:
            shorter = Counter(g[1:] for g in grams)
            self.lower.update(shorter)
            for gram, n in shorter.items():
                self.lower_total[gram[:-1]] += n
                self.lower_kinds[gram[:-1]] += 1
            grams = set(shorter)
        self.letters = len(grams) + 1
        self.grams: dict[str, float] = {}
        self.total, self.kinds = (Counter(), Counter()), (Counter(), Counter())
        for kind in (0, 1):
            for gram, n in self.top[kind].items():
                self.total[kind][gram[:-1]] += n
                self.kinds[kind][gram[:-1]] += 1

    def _shared(self, gram: str) -> float:
        if not gram:
            return 1 / self.letters
        total = self.lower_total.get(gram[:-1])
        if not total:
            return self._shared(gram[1:])
        rest = DISCOUNT * self.lower_kinds[gram[:-1]] / total
        return max(self.lower.get(gram, 0) - DISCOUNT, 0) / total + rest * self._shared(gram[1:])

    def _gram_ratio(self, gram: str) -> float:
        shared, logs = self._shared(gram[1:]), []
        for kind in (0, 1):
            total = self.total[kind].get(gram[:-1])
            seen = max(self.top[kind].get(gram, 0) - DISCOUNT, 0) + DISCOUNT * self.kinds[kind][gram[:-1]] * shared
            logs.append(math.log(seen / total if total else shared))
        return logs[1] - logs[0]

    def ratio(self, word: str) -> float:
        """Log-likelihood of ``word`` among toxic texts minus that among ordinary ones."""
        padded, out = "\x02" * (self.order - 1) + word + "\x03", 0.0
        for i in range(len(padded) - self.order + 1):
            gram = padded[i : i + self.order]
            if gram not in self.grams:
                seen = gram[:-1] in self.total[0] or gram[:-1] in self.total[1]
                self.grams[gram] = self._gram_ratio(gram) if seen else 0.0
            out += self.grams[gram]
        if len(self.grams) > _REMEMBERED:
            self.grams.clear()
        return out

    def __missing__(self, word: str) -> float:
        value = self.ratio(word)
        if len(self) < _REMEMBERED:
            self[word] = value
        return value

    def passage(self, text: str | None) -> float:
        """The largest mean ratio of any ``PASSAGE`` neighbouring words; a shorter text is one passage."""
        ratios = np.array([self[w] for w in words(text)])
        if len(ratios) < PASSAGE:
            return float(ratios.mean()) if len(ratios) else -math.inf
        sums = np.cumsum(np.insert(ratios, 0, 0.0))
        return float((sums[PASSAGE:] - sums[:-PASSAGE]).max() / PASSAGE)


def _texts(batch: pa.RecordBatch, name: str) -> list[str | None]:
    return batch.column(batch.schema.get_field_index(name)).to_pylist()


def _count_words(batches):
    for batch in batches:
        counts = {}
        for text, toxic in zip(_texts(batch, "text"), _texts(batch, "toxic"), strict=True):
            for word in words(text):
                counts.setdefault(word, [0, 0])[toxic] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), *(pa.array([c[k] for c in counts.values()], pa.int64()) for k in (0, 1))],
            ["word", "ordinary", "toxic"])


def _passages(model):
    def run(batches):
        spelling = model.value
        for batch in batches:
            scores = [spelling.passage(t) for t in _texts(batch, "text")]
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(scores, pa.float64())], [*rest.schema.names, "passage"])

    return run


def fit(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS):
    """The broadcast models and the passage score that separates toxic texts from others best.

    Fitted on up to ``per_class`` labelled texts of each class; every fourth of them only serves to
    place the threshold. A doc_id labelled both ways counts as toxic, rows without label don't count.
    """
    marked = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = marked.where("toxic = 1").orderBy(order).limit(per_class).unionByName(
        marked.where("toxic = 0").orderBy(order).limit(per_class))
    # At most 2 * per_class rows.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "text", F.col("toxic").cast("int").alias("toxic"), (F.pmod(order, F.lit(4)) == 0).alias("aside")).cache()
    counts = rows.where("not aside").mapInArrow(_count_words, "word string, ordinary long, toxic long")
    table = counts.groupBy("word").agg(F.sum("ordinary").alias("o"), F.sum("toxic").alias("t")).toArrow()
    columns = [table.column(i).to_pylist() for i in range(3)]
    spelling = Spelling({w: (o, t) for w, o, t in zip(*columns, strict=True)})
    model = docs.sparkSession.sparkContext.broadcast(spelling)
    judged = rows.where("aside").select("text", "toxic").mapInArrow(_passages(model), "toxic int, passage double").collect()
    rows.unpersist()
    return model, _threshold([(r.passage, r.toxic) for r in judged])


def _threshold(judged: list[tuple[float, int]]) -> float:
    """Midway between the two neighbouring scores that split the classes with fewest errors."""
    judged = sorted(judged)
    if not any(toxic for _, toxic in judged):
        return math.inf
    errors = sum(not toxic for _, toxic in judged)
    best, at = errors, judged[0][0]
    for (score, toxic), (after, _) in zip(judged, judged[1:] + [(judged[-1][0] + 1, 0)], strict=True):
        errors += 1 if toxic else -1
        if errors < best and after > score:
            best, at = errors, (score + after) / 2 if score > -math.inf else after
    return at


def toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """Every row of ``docs`` without its text, with ``score`` (0 to 1, higher: more likely toxic) and
    ``predicted`` (1 if score >= 0.5, else 0).

    ``labels`` (``doc_id, toxic``) marks some documents. A null or empty text scores 0, as does every
    text when no toxic example is given. Clashing columns ``score``, ``predicted`` and ``passage`` are replaced.
    """
    model, at = fit(docs, labels, per_class)
    docs = docs.drop("score", "predicted", "passage")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    scored = docs.mapInArrow(_passages(model), f"{schema}, passage double")
    score = F.lit(0.0) if at == math.inf else 1 / (1 + F.exp(F.lit(at) - F.col("passage")))
    return scored.withColumn("score", score).withColumn("predicted", (F.col("score") >= 0.5).cast("int")).drop("passage")
