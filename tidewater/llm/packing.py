"""Token sequences of bounded length from documents kept in their order.

The documents of a partition form one stream of tokens. Dynamic programming chooses where to
cut it: at the ends of documents and sentences if possible, so that padding and penalties for
truncation are least. As a cut's cost depends on the previous cut only through a running
minimum over the last window, a monotone queue finds each step's best in constant time.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import deque
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: What cutting costs, in tokens of padding: within a document after a sentence, and within a sentence.
AFTER_SENTENCE, IN_SENTENCE = 2, 12
#: What each sequence costs, so that full ones are preferred to many short ones without padding.
PER_SEQUENCE = 8
#: In a long sentence every so many tokens can be a cut.
_STRIDE = 16
_AHEAD = 64
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


#: Words of ASCII and Latin-1 letters, and how the tokenizer may split them once they are in lower case.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


class WordTokens(dict):
    """Token ids by word, as 32-bit numbers, for a tokenizer that drops white space.

    Remembers up to ``size`` words, then starts anew. Most new words consist of known parts: if the tokenizer splits words
    as ``_PARTS`` does, only new parts are encoded.
    """

    def __init__(self, path: str, size: int = 1_000_000):
        super().__init__()
        self.tokenizer, self.size = Tokenizer.from_file(path), size
        self.to_chars = ByteLevel(add_prefix_space=False, use_regex=False)
        self.parts: dict[str, bytes] = {}
        probe = "They'Re-read(3.14):a_b''SÉté"
        self.by_parts = self._joined(probe) == self._whole(probe)
        ends = [i for token, i in self.tokenizer.get_vocab().items() if re.fullmatch(r"[.!?…。]+(</w>)?", token)]
        self.ends_sentence = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        self.ends_sentence[ends] = True

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32).tobytes()

    def _joined(self, word: str) -> bytes:
        return b"".join([self.parts.get(part) or self._part(part) for part in _PARTS.findall(word.lower())])

    def _part(self, part: str) -> bytes:
        chars = part if part.isascii() else self.to_chars.pre_tokenize_str(part)[0][0]
        ids = array("I", [token.id for token in self.tokenizer.model.tokenize(chars)]).tobytes()
        if len(self.parts) >= self.size:
            self.parts.clear()
        self.parts[part] = ids
        return ids

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        # Special tokens such as <|endoftext|> are found in whole words only.
        ids = self._joined(text) if self.by_parts and "<" not in text and _PLAIN.fullmatch(text) else self._whole(text)
        if len(self) >= self.size:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: bytes | None, end: int) -> np.ndarray:
        words = b"".join(map(self.__getitem__, (text or b"").split()))
        return np.append(np.frombuffer(words, np.uint32), np.uint32(end))


@lru_cache(1)
def word_tokens(path: str) -> WordTokens:
    """The words known so far, kept from task to task of a Python worker."""
    return WordTokens(path)


def best_cuts(places: list[int], costs: list[int], window: int) -> list[int]:
    """The cuts, the last of ``places`` included, that minimise padding, ``costs`` and ``PER_SEQUENCE``.

    ``places`` are rising positions after 0, at most ``window`` apart, where the stream can be cut. Sequences are
    padded to ``window``, but for those whose length is a power of two.
    """
    at = np.array([0, *places])
    index = np.full(at[-1] + 1, -1)
    index[at] = np.arange(len(at))
    cut, earlier = [], []  # indexes of cuts, and of those that lie a power of two before them
    for power in range((window - 1).bit_length()):
        first = np.searchsorted(at, 1 << power)
        found = index[at[first:] - (1 << power)]
        cut.append(np.flatnonzero(found >= 0) + first)
        earlier.append(found[found >= 0])
    by_cut = np.argsort(np.concatenate(cut), kind="stable")
    unpadded = np.concatenate(earlier)[by_cut].tolist()
    begin = np.searchsorted(np.concatenate(cut)[by_cut], np.arange(len(at) + 1)).tolist()
    places = [0, *places]
    total, level, before = [0], [0], [0]  # level: total + place
    queue = deque([0])  # indexes whose level rises
    for j, (place, cost) in enumerate(zip(places[1:], costs, strict=True), 1):
        while places[queue[0]] < place - window:
            queue.popleft()
        i = queue[0]
        best = level[i] + window - place
        for k in unpadded[begin[j] : begin[j + 1]]:
            if total[k] < best:
                i, best = k, total[k]
        best += cost + PER_SEQUENCE
        before.append(i)
        total.append(best)
        best += place
        level.append(best)
        while queue and level[queue[-1]] >= best:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(places) - 1
    while j:
        cuts.append(places[j])
        j = before[j]
    return cuts[::-1]


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[list[int], list[int]]:
    """Positions where the stream can be cut, and what each cut costs."""
    cost = np.full(len(ids) + 1, -1, np.int64)
    cost[np.flatnonzero(ends_sentence[ids]) + 1] = AFTER_SENTENCE
    cost[doc_ends] = 0
    places = np.flatnonzero(cost >= 0)
    gaps = np.diff(places, prepend=0)
    for k in np.flatnonzero(gaps > _STRIDE):
        cost[places[k] - gaps[k] + _STRIDE : places[k] : _STRIDE] = IN_SENTENCE
    cost[0] = -1
    places = np.flatnonzero(cost >= 0)
    return places.tolist(), cost[places].tolist()


def _pack(path: str, window: int, end: int):
    def run(batches):
        tokens = word_tokens(path)
        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple[int, int, int, np.ndarray]] = []  # doc_id, doc_tokens, start, ids from there

        def flush(last: bool):
            nonlocal held, sequence
            ids = np.concatenate([x[3] for x in held])
            doc_ends = np.cumsum([len(x[3]) for x in held])
            cuts = best_cuts(*possible_cuts(ids, doc_ends, tokens.ends_sentence), window)
            if not last:
                cuts = cuts[:-2]  # the next documents may change the last ones
            rows, at, k = [], 0, 0
            for cut in cuts:
                offset = 0
                while at < cut:
                    doc_id, total, start, rest = held[k]
                    begin = int(doc_ends[k]) - len(rest)
                    stop = min(cut, int(doc_ends[k]))
                    piece = ids[at:stop]
                    rows.append((doc_id, start + at - begin, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), total,
                                 sequence, offset))
                    offset += len(piece)
                    at = stop
                    k += stop == doc_ends[k]
                sequence += 1
            if k < len(held) and at > doc_ends[k] - len(held[k][3]):
                doc_id, total, start, rest = held[k]
                done = at - (int(doc_ends[k]) - len(rest))
                held[k] = (doc_id, total, start + done, rest[done:])
            held = held[k:]
            columns = zip(*rows, strict=True) if rows else [()] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                              [c.split()[0] for c in SCHEMA.split(", ")])

        for batch in batches:
            size = sum(len(x[3]) for x in held)
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                ids = tokens.encode(text, end)
                held.append((doc_id, len(ids), 0, ids))
                size += len(ids)
                if size > _AHEAD * window:
                    yield flush(False)
                    size = sum(len(x[3]) for x in held)
        if held:
            yield flush(True)

    return run


def packed(docs: DataFrame, tokenizer: str, window: int = 2048, end: int = 1) -> DataFrame:
    """The pieces of every row of ``docs`` (``doc_id, text``) in sequences of at most ``window`` tokens.

    Returns ``doc_id, start`` (the document's tokens before the piece), ``length, ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``doc_tokens, sequence_id, offset`` (of the piece in its sequence).
    ``tokenizer`` is the path of a tokenizer's JSON file, on every executor; it must split at white space. A document is its ids without
    special tokens, then ``end``, so a null or empty text is ``end`` alone. Documents keep the order of their
    partition, repeated rows are packed each, other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_pack(tokenizer, window, end), SCHEMA)
