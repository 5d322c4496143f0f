"""Log-probabilities of texts from a backoff n-gram model kept as a distributed table.

An n-gram (state and next word) that was seen twice or more has an arc with a discounted probability; any other
word is reached over the next shorter state, at the price of the state's backoff weight. Written as the
difference that each n-gram makes to the sum of a text, arcs and backoff weights become one number per n-gram, so a text's
log-probability is the sum over its n-grams that are in the table. The table grows with the corpus; tasks hold
a copy of its most frequent part and a bitmap of what it contains, which save work and change no sum.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shingles import WordHashes, ascii_words, shingles
from tidewater.llm.storage import briefly_saved, saved

#: Longer n-grams than single words are learnt from so many occurrences on.
LEAST_COUNT = 2
ORDER = 3
DISCOUNT = 0.5
#: The token after a text's last word; no word contains a space.
END = b" "
#: Tasks hold the weights of n-grams with more than this share of all tokens: 2^20 of each length at most.
_CACHED_SHARE = 2.0**-20
#: Bits of a hash that choose its place in the bitmap of known n-grams (32 MB), and in one of its pieces.
_PLACE, _PIECE = 28, 15
#: Tokens whose n-grams are handled at once.
_CHUNK = 2_000_000


def held_out(doc_id: int | None) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 7 == 2


def _chunks(batches, wanted=lambda doc_id: True):
    """``doc_ids``, tokens of each text, and the hashes of all tokens, for some texts at a time."""
    known = WordHashes()
    for batch in batches:
        ids, sizes, hashes, held = [], [], [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), strict=True):
            if wanted(doc_id):
                found = known.of([*ascii_words(text.as_py()), END])
                ids.append(doc_id)
                sizes.append(len(found))
                hashes.append(found)
                held += len(found)
            if held > _CHUNK:
                yield ids, np.array(sizes), np.concatenate(hashes)
                ids, sizes, hashes, held = [], [], [], 0
        if ids:
            yield ids, np.array(sizes), np.concatenate(hashes)


def _grams(sizes: np.ndarray, hashes: np.ndarray, order: int):
    """For each length: ``keys``, the positions of those within one text, and the keys of the next shorter length.

    An n-gram's key is the hash of the keys of its first and its last n - 1 words.
    """
    owners, shorter = np.repeat(np.arange(len(sizes)), sizes), None
    keys = hashes
    for n in range(1, order + 1):
        yield n, keys, np.flatnonzero(owners[: len(keys)] == owners[n - 1 :]), shorter
        if len(keys) < 2:
            return
        keys, shorter = shingles(keys, 2), keys


def _count(size: int, seen):
    """Counts of the n-grams of one length; ``seen`` marks the next shorter ones that stay in the model.

    An n-gram is no more frequent than its parts, so those with a part that was left out need no counting.
    """

    def run(batches):
        for _, sizes, hashes in _chunks(batches, lambda doc_id: not held_out(doc_id)):
            for n, keys, inside, shorter in _grams(sizes, hashes, size):
                if n < size:
                    continue
                if shorter is not None:
                    marked = _marked(seen.value, shorter)
                    inside = inside[marked[inside] & marked[inside + 1]]
                found, first, counts = np.unique(keys[inside], return_index=True, return_counts=True)
                at = inside[first]
                state, rest = (np.zeros(len(at), np.uint64), found) if shorter is None else (shorter[at], shorter[at + 1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(state.view(np.int64)), pa.array(rest.view(np.int64)), pa.array(counts.astype(np.int64))],
                    ["state", "rest", "n"])

    return run


def _keyed(batches):
    for batch in batches:
        size, state, rest, n = (c.to_numpy() for c in batch.columns)
        both = np.column_stack([state, rest]).ravel().view(np.uint64)
        keys = np.where(size == 1, rest, shingles(both, 2)[::2].view(np.int64)) if len(size) else rest
        yield pa.RecordBatch.from_arrays([pa.array(keys), *batch.columns], ["key", "size", "state", "rest", "n"])


def weights(docs: DataFrame, order: int = ORDER) -> tuple[DataFrame, int, int]:
    """The model learnt from ``docs``, its number of tokens and of different words.

    ``key, n, size, weight``: what an n-gram adds to the log10 probability of a text that holds it.
    """
    with ExitStack() as steps:  # their copies are removed once the table is stored
        return _learnt(docs, order, lambda df, name: steps.enter_context(briefly_saved(df, name)))


def _learnt(docs: DataFrame, order: int, kept: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, int, int]:
    """As :func:`weights`; ``kept`` stores what is read several times on the way."""
    seen, by_size = None, []
    for size in range(1, order + 1):
        counted = docs.mapInArrow(_count(size, seen), "state long, rest long, n long").groupBy("state", "rest").agg(F.sum("n").alias("n"))
        if size > 1:
            counted = counted.where(F.col("n") >= LEAST_COUNT)
        counted = counted.select(F.lit(size).cast("byte").alias("size"), "state", "rest", "n")
        by_size.append(kept(counted.mapInArrow(_keyed, "key long, size byte, state long, rest long, n long"), "grams"))
        if seen:
            seen.destroy()  # else every executor keeps a copy on disk
        if size < order:
            seen = docs.sparkSession.sparkContext.broadcast(_bitmap(by_size[-1].where(F.col("n") >= LEAST_COUNT)))
    grams = reduce(DataFrame.unionByName, by_size)
    total, kinds = (x or 0 for x in grams.where("size = 1").agg(F.sum("n"), F.count("*")).first())
    whole = F.lit(float(max(total, 1)))
    level = grams.where("size = 1").select("key", "size", "n", ((F.col("n") - DISCOUNT) / whole).alias("p"), F.lit(0.0).alias("less"))
    levels = []
    for size in range(2, order + 1):
        # All parts of an n-gram occur at least as often as itself, so both joins find their row.
        states = level.select(F.col("key").alias("state"), F.col("n").alias("n_state"))
        lower = level.select(F.col("key").alias("rest"), F.col("p").alias("p_lower"))
        arcs = kept(grams.where(F.col("size") == size).join(states, "state").join(lower, "rest").select(
            "key", "size", "n", "state", ((F.col("n") - DISCOUNT) / F.col("n_state")).alias("p"), "p_lower"), "arcs")
        backoff = kept(arcs.groupBy("state").agg(F.log10(
            F.greatest(1 - F.sum("p"), F.lit(1e-9)) / F.greatest(1 - F.sum("p_lower"), F.lit(1e-9))).alias("backoff")), "backoff")
        levels.append(_weighted(level, backoff))
        level = arcs.join(backoff, "state").select(
            "key", "size", "n", "p", (F.log10("p_lower") + F.col("backoff")).alias("less"))
    table = level.select("key", "size", "n", (F.log10("p") - F.col("less")).alias("weight"))
    for other in levels:
        table = table.unionByName(other)
    return saved(table, "weights"), total, kinds


def _weighted(level: DataFrame, backoff: DataFrame) -> DataFrame:
    """An n-gram that is a state also brings its backoff weight, which arcs from it take back."""
    return level.join(backoff.withColumnRenamed("state", "key"), "key", "left").select(
        "key", "size", "n", (F.log10("p") - F.col("less") + F.coalesce("backoff", F.lit(0.0))).alias("weight"))


def _bitmap(table: DataFrame) -> np.ndarray:
    """One bit for each value of the highest bits of a key: whether the table has such a key."""
    place = F.shiftrightunsigned("key", 64 - _PLACE)
    pieces = table.groupBy(F.shiftright(place, _PIECE).alias("piece")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << _PIECE) - 1))).alias("bits")).toArrow()
    out = np.zeros((1 << (_PLACE - _PIECE), 1 << (_PIECE - 3)), np.uint8)
    for piece, bits in zip(pieces.column(0).to_pylist(), pieces.column(1).to_pylist(), strict=True):
        out[piece] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def _marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> np.uint64(64 - _PLACE)
    return bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0


def _score(shared, order: int):
    names = ["row", "doc_id", "held_out", "n_tokens", "known", "base", "part", "others"]

    def run(batches):
        (bitmap, cached, words, base, weight), row = shared.value, TaskContext.get().partitionId() << 33
        for ids, sizes, hashes in _chunks(batches):
            sums, others, owners = np.zeros((3, len(ids))), [], np.repeat(np.arange(len(ids)), sizes)
            for _, keys, inside, _ in _grams(sizes, hashes, order):
                keys, held = keys[inside], owners[inside]
                maybe = _marked(bitmap, keys)
                keys, held = keys[maybe], held[maybe]
                at = np.minimum(np.searchsorted(cached, keys), len(cached) - 1) if len(cached) else np.zeros(len(keys), int)
                hit = cached[at] == keys if len(cached) else np.zeros(len(keys), bool)
                for total, values in zip(sums, (words, base, weight), strict=True):
                    total += np.bincount(held[hit], values[at[hit]], len(ids))
                others.append((held[~hit], keys[~hit]))
            held, keys = (np.concatenate(x) for x in zip(*others, strict=True))
            keys = keys[np.argsort(held, kind="stable")]
            ends = np.cumsum([0, *np.bincount(held, minlength=len(ids))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(ids))), pa.array(ids, pa.int64()), pa.array(map(held_out, ids), pa.bool_()),
                 pa.array(sizes.astype(np.int64)), *map(pa.array, sums),
                 pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(keys.view(np.int64)))], names)
            row += len(ids)

    return run


def scored(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): ``held_out, n_tokens, n_known, train_tokens, base_score, score``.

    Learns from the rows that aren't ``held_out``, by a checksum of doc_id. Tokens are runs without ASCII white
    space, A-Z lower-cased, and one end; a null text is the end alone. ``base_score`` is the add-one unigram
    log10 probability, ``score`` that of the backoff model; both share one outcome for all unseen words. Repeated
    rows count and are scored each. Without training rows every token is unseen and both scores are 0.
    """
    docs = docs.select("doc_id", "text")
    table, total, kinds = weights(docs, order)
    is_word = F.col("size") == 1
    table = table.select("key", "n", is_word.cast("double").alias("word"),
                         F.when(is_word, F.log10(F.col("n") + 1)).otherwise(0.0).alias("base"), "weight")
    frequent = F.col("n") > total * _CACHED_SHARE
    top = table.where(frequent).drop("n").toArrow()
    keys, *values = (top.column(i).to_numpy() for i in range(4))
    keys = keys.view(np.uint64)
    by_key = np.argsort(keys)
    shared = docs.sparkSession.sparkContext.broadcast((_bitmap(table), keys[by_key], *(v[by_key] for v in values)))

    rows = saved(docs.mapInArrow(
        _score(shared, order), "row long, doc_id long, held_out boolean, n_tokens long, known double, base double, part double, "
        "others array<long>"), "scores")
    shared.destroy()
    sums = rows.select("row", F.explode("others").alias("key")).join(table.where(~frequent), "key").groupBy("row").agg(
        F.sum("word").alias("more_known"), F.sum("base").alias("more_base"), F.sum("weight").alias("more_part"))
    known, base, part = (F.col(c) + F.coalesce(f"more_{c}", F.lit(0.0)) for c in ("known", "base", "part"))
    unseen = math.log10(DISCOUNT * kinds / total) if total else 0.0
    return rows.drop("others").join(sums, "row", "left").select(
        "doc_id", "held_out", "n_tokens", known.cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (base - F.col("n_tokens") * math.log10(total + kinds + 1)).alias("base_score"),
        (part + (F.col("n_tokens") - known) * unseen).alias("score"))
