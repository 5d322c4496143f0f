"""Documents linked by the Jaccard similarity of their word shingles.

A T-occurrence search: a document is similar to another if it occurs in at least T of
the other's inverted lists, one list per shingle. Sharing one shingle order, two similar
documents must meet early in it, so only the first part of each document's shingles is
indexed, with very common shingles ordered last. Candidates are then searched with
DivideSkip: short lists are merged through a heap, long ones only probed by binary search.
"""

from __future__ import annotations

import heapq
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.groups import linked
from tidewater.llm.shingles import WordHashes, ascii_words, shingle_set
from tidewater.llm.storage import saved

#: A shingle is common if it makes up more than this share of all shingles, so there are at most 2^18.
COMMON_SHARE = 2.0**-18
_CHUNK = 2_000_000


def least_overlap(size: int, percent: int) -> int:
    """Shingles that a document of ``size`` shares with any other at this similarity."""
    return -(-percent * size // 100)


def _extra(size):
    """Further shared shingles asked for in the indexed part, which grows by as many."""
    return size // 32


def divide_skip(lists: list[np.ndarray], need: int) -> dict[int, int]:
    """Members of at least ``need`` of the sorted ``lists``, with the number of lists that hold them.

    Any such member is in ``need - L`` of the lists that remain without the ``L`` longest. Those
    are merged through a heap; the longest are only probed for members that pass.
    """
    lists = sorted(lists, key=len)
    if need < 1 or len(lists) < need:
        return {}
    skipped = min(need - 1, int(need / (0.0085 * np.log2(len(lists[-1]) + 1) + 1)))
    short, long = lists[: len(lists) - skipped], lists[len(lists) - skipped :]
    merged = groupby(heapq.merge(*(x.tolist() for x in short)))
    passed = [(m, n) for m, run in merged if (n := sum(1 for _ in run)) >= need - skipped]
    if not passed:
        return {}
    members, counts = np.array(passed).T
    for values in long:
        at = np.minimum(np.searchsorted(values, members), len(values) - 1)
        counts = counts + (values[at] == members)
    return {int(m): int(n) for m, n in zip(members, counts, strict=True) if n >= need}


class InvertedLists:
    """For each shingle of ``members`` the sorted positions of those that hold it."""

    def __init__(self, members: list[np.ndarray]):
        self.sizes = np.array([len(m) for m in members])
        values, owners = np.concatenate(members), np.repeat(np.arange(len(members)), self.sizes)
        order = np.argsort(values, kind="stable")
        self.values, self.owners = values[order], owners[order]

    def search(self, query: np.ndarray, percent: int) -> list[int]:
        """Positions of the members whose Jaccard similarity with ``query`` is at least ``percent``."""
        start, end = (np.searchsorted(self.values, query, side) for side in ("left", "right"))
        lists = [self.owners[i:j] for i, j in zip(start.tolist(), end.tolist(), strict=True) if i < j]
        least = max(least_overlap(len(query), percent),
                    -(-percent * (len(query) + int(self.sizes.min())) // (100 + percent)))
        found = divide_skip(lists, least)
        return [m for m, both in found.items() if 100 * both >= percent * (len(query) + int(self.sizes[m]) - both)]


def _texts(batch: pa.RecordBatch):
    return zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per row ``doc_id, size, digest`` of its shingle set; besides, rows without digest that hold
    ``shingle, seen`` for shingles met repeatedly in one part of the corpus."""

    def run(batches):
        hashes, held, count = WordHashes(), [], 0

        def repeated():
            values, seen = np.unique(np.concatenate(held), return_counts=True)
            values, seen = values[seen > 2], seen[seen > 2]
            none = pa.nulls(len(values))
            return pa.RecordBatch.from_arrays(
                [none.cast(pa.int64()), none.cast(pa.int32()), none.cast(pa.binary()), pa.array(values.view(np.int64)),
                 pa.array(seen.astype(np.int64))], schema.names)

        for batch in batches:
            rows = []
            for doc_id, text in _texts(batch):
                shingles = shingle_set(hashes.of(ascii_words(text)), width)
                rows.append((doc_id, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes())))
                held.append(shingles)
                count += len(shingles)
                if count > _CHUNK:
                    yield repeated()
                    held, count = [], 0
            ids, sizes, digests = zip(*rows, strict=True) if rows else ((), (), ())
            none = pa.nulls(len(rows)).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()), none, none],
                schema.names)
        if held:
            yield repeated()

    schema = pa.schema([("doc_id", pa.int64()), ("size", pa.int32()), ("digest", pa.binary()),
                        ("shingle", pa.int64()), ("seen", pa.int64())])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, size int, digest binary, shingle long, seen long")


def common_shingles(signed: DataFrame) -> np.ndarray:
    """The shingles that exceed ``COMMON_SHARE``, of which there are at most ``1 / COMMON_SHARE``."""
    total = signed.agg(F.sum("size")).first()[0] or 0
    rows = (
        signed.where("seen is not null").groupBy("shingle").agg(F.sum("seen").alias("seen"))
        .where(F.col("seen") > max(32, total * COMMON_SHARE)).select("shingle").toArrow()
    )
    return np.sort(rows.column(0).to_numpy().view(np.uint64))


def indexed(docs: DataFrame, width: int, percent: int, common: np.ndarray) -> DataFrame:
    """``key, id, size``: for each document the first of its shingles, in an order shared by all, that
    any similar document must also have among its first. Skips a text met before in the same task."""
    last = docs.sparkSession.sparkContext.broadcast(common)

    def run(batches):
        hashes, met, common = WordHashes(), set(), last.value
        for batch in batches:
            keys, ids, sizes = [], [], []
            for doc_id, text in _texts(batch):
                shingles = shingle_set(hashes.of(ascii_words(text)), width)
                size = len(shingles)
                mark = xxhash.xxh3_128_digest(shingles.tobytes())
                if not size or doc_id is None or mark in met:
                    continue
                met.add(mark)
                if len(common):
                    at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
                    late = common[at] == shingles
                    shingles = np.concatenate([shingles[~late], shingles[late]])
                first = size - least_overlap(size, percent) + 1 + _extra(size)
                keys.append(shingles[:first])
                ids.append(doc_id)
                sizes.append(size)
            if ids:
                lengths = [len(k) for k in keys]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(np.array(ids, np.int64), lengths)),
                     pa.array(np.repeat(np.array(sizes, np.int32), lengths))], ["key", "id", "size"])

    return docs.select("doc_id", "text").mapInArrow(run, "key long, id long, size int")


def _shared(batches):
    """Rows whose key occurs twice or more in the partition."""
    parts = list(batches)
    if parts:
        table = pa.Table.from_batches(parts)
        keys = table.column("key").to_numpy()
        order = np.argsort(keys, kind="stable")
        same = np.diff(keys[order]) == 0
        keep = np.zeros(len(keys), bool)
        keep[order[1:][same]] = keep[order[:-1][same]] = True
        yield from table.filter(pa.array(keep)).to_batches()


def _shingles_of(width: int):
    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(hashes.of(ascii_words(text)), width).tobytes() for _, text in _texts(batch)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "data"])

    return run


def _verify(percent: int):
    """Keeps the true links of pairs; neighbouring rows with one query are searched together."""

    def run(batches):
        for batch in batches:
            links = []
            rows = zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True)
            for (a, query), block in groupby(rows, key=lambda r: (r[0], r[2])):
                block = list(block)
                members = [np.frombuffer(r[3], np.uint64) for r in block]
                found = InvertedLists(members).search(np.frombuffer(query, np.uint64), percent)
                links += [(a, block[m][1]) for m in found]
            yield _links(links)

    return run


def _search_blocks(percent: int):
    """Connects rows on the left with similar ones on the right that nothing connects to them yet.

    Of two rows that are apart at most one is in the largest component, so the other is the query.
    """

    def connect(left, right):
        joined = {row[1]: row[1] for row in left + right}
        largest = Counter(row[1] for row in left + right).most_common(1)[0][0]
        for queries, members in ((left, right), (right, left)):
            lists = None
            for a, own, query in queries:
                if own == largest or all(joined[c] == joined[own] for _, c, _ in members):
                    continue
                lists = lists or InvertedLists([x for _, _, x in members])
                for b, c, _ in (members[m] for m in lists.search(query, percent)):
                    if joined[c] != joined[own]:
                        yield a, b
                        old, new = joined[c], joined[own]
                        joined = {k: new if v == old else v for k, v in joined.items()}

    def run(batches):
        for batch in batches:
            links = []
            for i in range(batch.num_rows):
                links += connect(*(
                    [(r["id"], r["component"], np.frombuffer(r["data"], np.uint64)) for r in batch.column(k)[i].as_py()]
                    for k in (0, 1)))
            yield _links(links)

    return run


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Words are runs without ASCII white space, A-Z lower-cased. Two texts link if their sets of
    ``width``-word shingles have a Jaccard similarity of at least ``percent`` / 100; a text of fewer
    words has its whole sequence as its one shingle. ``component_id`` is the smallest doc_id reachable
    by links. A null text or one without words has no shingles and links with nothing; a null doc_id has
    a null component. Rows that share a doc_id count as one node of the graph; each keeps its own row.
    Other columns are ignored.
    """
    signed = saved(signatures(docs, width), "signatures")
    rows = signed.where("digest is not null").select("doc_id", "size", "digest")
    first = rows.where("size > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = saved(
        rows.where("size > 0").join(first, "digest").where("doc_id <> first").select(F.col("doc_id").alias("id"), "first"),
        "copies",
    )

    postings = indexed(docs, width, percent, common_shingles(signed))
    postings = postings.repartition("key").mapInArrow(_shared, postings.schema)
    postings = (
        postings.join(copies, "id", "left").select("key", F.coalesce("first", "id").alias("id"), "size").distinct()
    )
    postings = saved(postings, "postings")
    enough = postings.groupBy("id").agg(F.count("*").alias("n"), F.max("size").alias("size")).where(
        F.col("n") > _extra_column(F.col("size")))
    postings = saved(postings.join(enough.select("id"), "id", "left_semi"), "postings")

    wanted = postings.select("id").distinct()
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(wanted, "id", "left_semi")
    sets = saved(texts.mapInArrow(_shingles_of(width), "id long, data binary"), "sets")

    groups = linked(
        postings,
        sets,
        lambda pairs: pairs.select("a", "b", "a_data", "b_data").mapInArrow(_verify(percent), "a long, b long"),
        lambda blocks: blocks.mapInArrow(_search_blocks(percent), "a long, b long"),
        percent,
        lambda size: 1 + _extra_column(size),
    )
    placed = copies.join(groups, F.col("first") == groups["id"], "left").select(
        copies["id"], F.coalesce("component", "first").alias("component"))
    labels = groups.unionByName(placed).groupBy(F.col("id").alias("doc_id")).agg(F.min("component").alias("component"))
    return rows.join(labels, "doc_id", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def _extra_column(size: Column) -> Column:
    return F.floor(size / 32)
