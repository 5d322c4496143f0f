"""Benchmark passages that occur verbatim in documents, found with suffix arrays.

Each part of the corpus gets a suffix array of its word sequence. Every suffix of every
benchmark item is looked up in it by binary search, which gives the places of all its
windows and the longest verbatim match.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A window: so many consecutive words of an item, or all words of a shorter item.
WINDOW = 10
#: Benchmark text that one pass over the documents looks for; more takes more passes.
PASS_BYTES = 32_000_000
#: Words of documents that share one suffix array.
_PART = 2_000_000
_SEPARATE = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII, A-Z lower-cased."""
    return text.lower().translate(_SEPARATE).split() if text else []


class Items:
    """Benchmark items as sequences of word numbers, four bytes a word."""

    def __init__(self, rows: list[tuple[str | None, bytes | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.items = []
        pairs = set()
        for name, text in rows:
            item = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text)]
            if item:
                self.items.append((name, np.array(item, ">u4").tobytes(), len(item), min(window, len(item))))
                pairs.update(a << 32 | b for a, b in zip(item, item[1:]))
        self.pairs = np.array(sorted(pairs), np.int64)
        self.shortest = min((span for *_, span in self.items), default=0)
        self.widest = max((span for *_, span in self.items), default=0)


class SuffixArray:
    """The suffixes of ``numbers`` that can start a benchmark window, in order."""

    def __init__(self, numbers: np.ndarray, items: Items):
        # A suffix matters as far as its neighbouring words are neighbours in some item.
        if items.shortest > 1 and len(items.pairs):
            pairs = numbers[:-1] << 32 | numbers[1:]
            at = np.minimum(np.searchsorted(items.pairs, pairs), len(items.pairs) - 1)
            follows = np.append((items.pairs[at] == pairs) & (numbers[:-1] > 0), False)
        else:
            follows = np.append((numbers[:-1] > 0) & (numbers[1:] > 0), False) if len(numbers) else np.zeros(0, bool)
        ends = np.flatnonzero(~follows) + 1
        starts = np.flatnonzero(numbers > 0)
        stops = ends[np.searchsorted(ends, starts, "right")] if len(starts) else starts
        keep = stops - starts >= items.shortest
        data = numbers.astype(">u4").tobytes()
        # Longer matches follow from those of a window, so no more of a suffix needs to be in order.
        suffixes = sorted(
            (data[4 * p : 4 * min(e, p + items.widest)], p) for p, e in zip(starts[keep].tolist(), stops[keep].tolist(), strict=True)
        )
        self.keys, self.places = [k for k, _ in suffixes], np.array([p for _, p in suffixes], np.int64)

    def matches(self, item: bytes, size: int, span: int):
        """``place, length`` of each longest match with a part of the item, of ``span`` words or more."""
        next_places = next_lengths = np.zeros(0, np.int64)
        for start in reversed(range(size - span + 1)):
            window = item[4 * start : 4 * (start + span)]
            low = bisect_left(self.keys, window)
            high = bisect_right(self.keys, window + b"\xff" * 4, low)
            if low == high and not len(next_places):
                continue
            places = np.sort(self.places[low:high])
            # A match is one word longer than that of the next suffix one place on, if there is one.
            lengths, longest = np.full(len(places), span), np.ones(len(next_places), bool)
            if len(next_places):
                at = np.minimum(np.searchsorted(next_places, places + 1), len(next_places) - 1)
                goes_on = next_places[at] == places + 1
                lengths[goes_on] = next_lengths[at[goes_on]] + 1
                longest[at[goes_on]] = False
            yield from zip(next_places[longest].tolist(), next_lengths[longest].tolist())
            next_places, next_lengths = places, lengths
        yield from zip(next_places.tolist(), next_lengths.tolist())


def _find(shared):
    """Adds the matches with the items of one pass to ``hits`` (word ranges), ``items`` and ``longest``."""

    def search(texts, found, items):
        sizes = [len(t) + 1 for t in texts]
        numbers = np.fromiter(
            (n for t in texts for n in (*(items.numbers.get(w, 0) for w in t), 0)), np.int64, sum(sizes))
        offsets = np.cumsum([0, *sizes])
        suffixes = SuffixArray(numbers, items)
        if not suffixes.keys:
            return
        for name, item, size, span in items.items:
            for place, length in suffixes.matches(item, size, span):
                k = int(np.searchsorted(offsets, place, "right")) - 1
                start = place - int(offsets[k])
                found[k][0].append((start, start + length))
                if name is not None:
                    found[k][1].add(name)

    def run(batches):
        items = shared.value
        for batch in batches:
            column = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
            texts = [words(t) for t in column["text"].cast(pa.binary()).to_pylist()]
            found = [
                (list(zip(h[::2], h[1::2], strict=True)), set(i))
                for h, i in zip(column["hits"].to_pylist(), column["items"].to_pylist(), strict=True)
            ]
            start, held = 0, 0
            for k, text in enumerate(texts):
                held += len(text)
                if held > _PART or k == len(texts) - 1:
                    search(texts[start : k + 1], found[start : k + 1], items)
                    start, held = k + 1, 0
            column["n_words"] = pa.array([len(t) for t in texts], pa.int64())
            column["hits"] = pa.array([[x for r in _merged(h) for x in r] for h, _ in found], pa.list_(pa.int64()))
            column["items"] = pa.array([sorted(i, key=str) for _, i in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(list(column.values()), list(column))

    return run


def _merged(ranges: list[tuple[int, int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): ``n_words``, ``hits`` (flat word ranges, start inclusive, end
    exclusive, that windows of ``benchmark`` cover) and ``items`` (item_ids with a window there, as strings).

    Null and wordless texts have no words, hits or items; likewise items without words match nothing. An item
    without item_id counts for ``hits`` only. Repeated rows are each judged alike; other columns are ignored.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    sought = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    state = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<long>").alias("hits"), F.array().cast("array<string>").alias("items"))
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in state.schema)
    for k in range(passes):
        part = sought.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).toArrow()
        rows = list(zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary()).to_pylist(), strict=True))
        shared = docs.sparkSession.sparkContext.broadcast(Items(rows, window))
        state = state.mapInArrow(_find(shared), kinds)
    return state.drop("text")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_words, n_hit`` (words inside a benchmark window), ``n_items``,
    ``items_sha256`` (of the sorted item_ids joined by commas) and ``contaminated`` (n_hit > 0)."""
    found = benchmark_matches(docs, benchmark, window)
    hit = F.aggregate("hits", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("sign")),
                      lambda a, x: F.struct((a.n + a.sign * x).alias("n"), (-a.sign).alias("sign")), lambda a: a.n)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
