"""Stretches in which a text repeats itself with a fixed period.

A text's words are compressed by Re-Pair: the most frequent pair of neighbouring symbols becomes a new one
until no pair occurs twice. A repetition that isn't all inside one half of a symbol crosses the
boundary between its halves, so searching each symbol's boundary once finds every repetition within it.
What is found holds wherever the symbol was derived; intervals of one period that overlap are merged.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words in the shortest repetition that counts.
LEAST_WORDS = 12


def re_pair(words: list[int]) -> tuple[list[tuple[int, int, list[int]]], list[int]]:
    """Compresses ``words``: per new symbol the words in its left half, in all, and the positions it was
    derived at; and the positions of the symbols that are left."""
    end = len(words)
    symbols, after, before = list(words), list(range(1, end + 1)), list(range(-1, end - 1))
    places = defaultdict(list)
    for i, pair in enumerate(zip(words, words[1:])):
        places[pair].append(i)
    queue = [(-len(at), pair) for pair, at in places.items() if len(at) > 1]
    heapq.heapify(queue)
    rules, symbol = [], max(words, default=0)
    while queue:
        count, pair = heapq.heappop(queue)
        a, b = pair
        at = [i for i in places[pair] if symbols[i] == a and after[i] < end and symbols[after[i]] == b]
        if len(at) < 2:
            continue
        if len(at) < -count and queue and len(at) < -queue[0][0]:  # some have gone since it was queued
            places[pair] = at
            heapq.heappush(queue, (-len(at), pair))
            continue
        symbol += 1
        derived, middle = [], after[at[0]] - at[0]
        for i in at:
            j = after[i]
            if symbols[i] == a and j < end and symbols[j] == b:  # the one before may have taken it
                symbols[i], symbols[j], after[i] = symbol, -1, after[j]
                if after[j] < end:
                    before[after[j]] = i
                derived.append(i)
        rules.append((middle, after[derived[0]] - derived[0], derived))
        fresh = defaultdict(list)
        for i in derived:
            if before[i] >= 0:
                fresh[symbols[before[i]], symbol].append(before[i])
            if after[i] < end and symbols[after[i]] != symbol:
                fresh[symbol, symbols[after[i]]].append(i)
        for pair, at in fresh.items():
            if len(at) > 1:
                places[pair] = at
                heapq.heappush(queue, (-len(at), pair))
    left, i = [], 0
    while i < end:
        left.append(i)
        i = after[i]
    return rules, left


def _halves(starts: list[int], end: int) -> list[np.ndarray]:
    """``start, middle, end`` of the symbols that join the rest of a grammar two by two."""
    bounds, step, out = np.array([*starts, end]), 1, []
    while step < len(starts):
        middle = np.arange(step, len(starts), 2 * step)
        out.append(np.stack([bounds[middle - step], bounds[middle], bounds[np.minimum(middle + step, len(starts))]]))
        step *= 2
    return out


class _Names:
    """Equal numbers for equal stretches of 1, 2, 4, ... words, so that two places are compared exactly in few steps."""

    def __init__(self, words: np.ndarray):
        self.levels = [words]

    def level(self, k: int) -> np.ndarray:
        while len(self.levels) <= k:
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            pairs = last[:-half] * (int(last.max()) + 1) + last[half:]
            self.levels.append(np.unique(pairs, return_inverse=True)[1])
        return self.levels[k]

    def same(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """Words that agree from positions ``a`` and ``b`` on (or before them), at most ``most``."""
        done = np.zeros_like(a)
        for k in reversed(range(int(most.max(initial=0)).bit_length())):
            names, step = self.level(k), 1 << k
            todo = np.flatnonzero(done + step <= most)
            shift = -done[todo] - step if back else done[todo]
            done[todo[names[a[todo] + shift] == names[b[todo] + shift]]] += step
        return done


def _crossing(names: _Names, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    """``symbol, start, end, period`` of repetitions within symbols that cross their middles."""
    words, found = names.levels[0], []
    most = (end - start) // 2
    # Of two periods or more, one lies on this side of the middle: there a word next to it recurs.
    for side, room in ((-1, np.minimum(end - middle, most)), (0, np.minimum(middle - start, most))):
        symbol = np.repeat(np.arange(len(room)), room)
        period = np.arange(len(symbol)) - np.repeat(np.cumsum(room) - room, room) + 1
        at = middle[symbol] - (1 if side else period)
        same = np.flatnonzero(words[at] == words[at + period])
        found.append(np.stack([symbol[same], at[same], period[same]]))
    symbol, at, period = np.concatenate(found, axis=1)
    # The words that recur one period later make up a stretch of six at least; most candidates end sooner.
    low, high = start[symbol], end[symbol] - period
    few = np.ones(len(at), np.int64)
    for way in (1, -1):
        on = np.arange(len(at))
        for k in range(1, LEAST_WORDS // 2):
            place = at[on] + way * k
            on = on[(place >= low[on]) & (place < high[on])]
            place = at[on] + way * k
            on = on[words[place] == words[place + period[on]]]
            few[on] += 1
    keep = few >= LEAST_WORDS // 2
    symbol, at, period, low, high = (x[keep] for x in (symbol, at, period, low, high))
    first = at - names.same(at, at + period, at - low, back=True)
    last = at + names.same(at, at + period, high - at)
    keep = last - first >= np.maximum(period, LEAST_WORDS - period)
    found = np.stack([symbol, first, last + period, period])[:, keep]
    # The same stretch also has all multiples of its period.
    found = found[:, np.lexsort(found[::-1])]
    return found[:, np.r_[True, (np.diff(found[:3]) != 0).any(axis=0)]] if found.size else found


def repetitions(words: list[bytes]) -> list[tuple[int, int, int]]:
    """``start, length, period`` of each longest stretch of words that repeats itself, by start and period."""
    if len(words) < LEAST_WORDS:
        return []
    numbers = {}
    ids = [numbers.setdefault(w, len(numbers)) for w in words]
    rules, left = re_pair(ids)
    rules = [r for r in rules if r[1] >= LEAST_WORDS]
    spans = np.array([(at[0], at[0] + middle, at[0] + size) for middle, size, at in rules], np.int64).reshape(-1, 3).T
    start, middle, end = np.concatenate([spans, *_halves(left, len(words))], axis=1)
    found = set()
    for symbol, first, last, period in _crossing(_Names(np.array(ids)), start, middle, end).T.tolist():
        derived = rules[symbol][2] if symbol < len(rules) else [first]
        shift = start[symbol] if symbol < len(rules) else first
        found.update((period, int(i + first - shift), int(i + last - shift)) for i in derived)
    merged = []
    for period, first, last in sorted(found):
        if merged and merged[-1][0] == period and first + period <= merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], last)
        else:
            merged.append([period, first, last])
    return sorted((first, last - first, period) for period, first, last in merged)


def without_repetitions(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with only the first period of each repetition."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(keep).tolist()]


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs`` (``doc_id, text``).

    ``runs`` are structs ``start, length, period``, counted in words between ASCII white space: stretches of at least
    ``LEAST_WORDS`` words and two periods in which words one period apart are equal, as long as they get, each with
    its smallest period. ``collapsed`` is the text with one period of each, its words joined by single
    spaces. A missing or empty text has no runs and an empty ``collapsed``. Other columns are ignored.
    """
    run_type = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))

    def run(batches):
        for batch in batches:
            found, texts = [], []
            for text in batch.column(1).cast(pa.binary()):
                words = (text.as_py() or b"").split()
                runs = repetitions(words)
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                texts.append(b" ".join(without_repetitions(words, runs)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, run_type), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def summary(found: DataFrame) -> DataFrame:
    """One row per row of :func:`repeated_stretches`: the number of runs, the longest, and digests of runs and collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"), F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.expr("(1000 * _longest.length) div (-_longest.period)").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
