"""Near-duplicate documents by an inverted join of their MinHash signatures.

A signature has ``COORDINATES`` values; of each, two texts have the same with a probability equal to
their Jaccard similarity. Values that no other document has are dropped, and with them all documents that can't agree
with any in ``LEAST_EQUAL`` coordinates. The others are posted under their rarest values only: documents that agree
that often must meet there too, so long lists, as of passages that many documents share, are skipped. Collisions of
documents that met are then counted over all coordinates, and the pairs left confirmed on full shingle sets.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.groups import components, linked
from tidewater.llm.shingles import WordHashes, ascii_words, shingle_set
from tidewater.llm.storage import saved

#: Of 40 values, fewer than 24 agree in one of 40,000 pairs at a similarity of 0.85, and in far fewer above.
COORDINATES, LEAST_EQUAL = 40, 24
#: Posted coordinates in which two such documents agree at least.
MEETINGS = 2
#: A set of shingles that makes up a larger share of all rows is joined by broadcast; there are fewer than 1,000.
_HOT_SHARE = 0.001
_MASKS, _FACTORS, _MARKS = np.random.default_rng(3).integers(0, 1 << 64, (3, COORDINATES), np.uint64)
_FACTORS = _FACTORS | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set; values of different coordinates differ."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 10_000):
        hashed = (shingles[start : start + 10_000, None] ^ _MASKS) * _FACTORS
        np.minimum(least, hashed.min(axis=0), out=least)
    return least ^ _MARKS


def colliding(query: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Which rows of ``members`` agree with ``query`` in at least ``LEAST_EQUAL`` coordinates.

    Those that don't agree in any of the first ones are skipped, as too few are left.
    """
    first = COORDINATES - LEAST_EQUAL + 1
    met = np.flatnonzero((members[:, :first] == query[:first]).any(axis=1))
    return met[np.count_nonzero(members[met] == query, axis=1) >= LEAST_EQUAL]


def signed(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, size, digest, signature`` of the shingle set of each row; the last two are null without words."""

    def run(batches):
        hashes = WordHashes()
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                shingles = shingle_set(hashes.of(ascii_words(text.as_py())), width)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                signatures.append(signature(shingles).view(np.int64) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signatures, pa.list_(pa.int64()))], ["doc_id", "size", "digest", "signature"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, size long, digest binary, signature array<long>")


class _Texts:
    """Signatures and shingle sets of the texts seen last."""

    def __init__(self, width: int):
        self.width, self.hashes, self.known, self.held = width, WordHashes(), {}, 0

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        if text not in self.known:
            if self.held > 5_000_000:
                self.known, self.held = {}, 0
            shingles = shingle_set(self.hashes.of(ascii_words(text.encode())), self.width)
            self.held += len(shingles)
            self.known[text] = signature(shingles), shingles
        return self.known[text]


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[i] for x in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])


def _verify(width: int, percent: int):
    """Keeps the true links of pairs ``a, b, a_data, b_data``."""

    def run(batches):
        sets = _Texts(width)
        for batch in batches:
            links = []
            rows = zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True)
            for (a, text), block in groupby(rows, key=lambda r: (r[0], r[2])):
                query, shingles = sets(text)
                others = [(b, *sets(other)) for _, b, _, other in block]
                for m in colliding(query, np.stack([s for _, s, _ in others])).tolist():
                    if _similar(shingles, others[m][2], percent):
                        links.append((a, others[m][0]))
            yield _links(links)

    return run


def _search(width: int, percent: int):
    """Links that connect similar rows of two blocks, unless something connects them already."""

    def connect(left, right, sets):
        joined = {row["component"]: row["component"] for row in left + right}
        members = [sets(row["data"]) for row in right]
        matrix = np.stack([s for s, _ in members])
        for row in left:
            own = row["component"]
            if all(joined[other["component"]] == joined[own] for other in right):
                continue
            query, shingles = sets(row["data"])
            for m in colliding(query, matrix).tolist():
                old, new = joined[right[m]["component"]], joined[own]
                if old != new and _similar(shingles, members[m][1], percent):
                    yield row["id"], right[m]["id"]
                    joined = {k: new if v == old else v for k, v in joined.items()}

    def run(batches):
        sets = _Texts(width)
        for batch in batches:
            links = []
            for i in range(batch.num_rows):
                links += connect(*(batch.column(k)[i].as_py() for k in (0, 1)), sets)
            yield _links(links)

    return run


def near_duplicates(docs: DataFrame, width: int = 3, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Words are runs without ASCII white space, A-Z lower-cased. Two texts link if their sets of ``width``-word
    shingles have a Jaccard similarity of at least ``percent`` / 100; a text of fewer words has its whole sequence
    as its one shingle. ``component_id`` is the smallest doc_id reachable by links, and the document that has it is
    kept. A missing or empty text has no shingles, links with nothing and is kept. Rows that share a doc_id
    are one document, linked with whatever one of their texts links with. A row without doc_id takes no part: its
    component is null, and it is kept. Other columns are ignored.
    """
    rows = saved(signed(docs, width), "signatures")
    texts = rows.where("digest is not null and doc_id is not null")
    firsts = saved(texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "firsts")

    one_each = texts.join(firsts.select("digest", F.col("first").alias("doc_id")), ["digest", "doc_id"])
    values = saved(one_each.select(F.explode("signature").alias("key"), F.col("doc_id").alias("id")).distinct(), "values")
    shared = values.join(values.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key")
    by_rarity = Window.partitionBy("id").orderBy("n", "key")
    # Of all coordinates the rarest are posted, but a value of one document alone meets no other.
    posted = (
        shared.withColumns({"shared": F.count("*").over(Window.partitionBy("id")), "place": F.row_number().over(by_rarity)})
        .where(F.col("place") <= F.col("shared") - LEAST_EQUAL + MEETINGS).select("key", "id"))
    sizes = one_each.groupBy(F.col("doc_id").alias("id")).agg(F.max("size").alias("size"))
    posted = saved(posted.join(sizes, "id"), "postings")
    data = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("data")).where("data is not null")
    # Comparing takes long for few bytes, so blocks are dealt to all tasks, and not merged by size.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    data = saved(data.join(posted.select("id").distinct(), "id", "left_semi"), "texts")
    groups = linked(
        posted, data,
        lambda pairs: pairs.select("a", "b", "a_data", "b_data").mapInArrow(_verify(width, percent), "a long, b long"),
        lambda blocks: blocks.repartition(tasks).mapInArrow(_search(width, percent), "a long, b long"),
        percent,
        lambda _: F.lit(MEETINGS))

    # Texts of one document that first occur in different ones connect these.
    repeated = texts.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    bridges = texts.join(repeated, "doc_id").join(firsts, "digest").where("doc_id <> first").select(
        F.col("doc_id").alias("a"), F.col("first").alias("b"))
    if not bridges.isEmpty():
        groups = components(bridges.unionByName(groups.select(F.col("id").alias("a"), F.col("component").alias("b"))))

    labels = saved(
        firsts.join(groups, F.col("first") == F.col("id"), "left")
        .select("digest", "copies", F.coalesce("component", "first").alias("component_id"))
        .where("copies > 1 or component_id <> first"), "labels")
    hot = F.broadcast(labels.where(F.col("copies") > max(1_000, _HOT_SHARE * rows.count())).select("digest", "component_id"))
    cold = labels.join(hot, "digest", "left_anti").select("digest", "component_id")
    placed = rows.join(hot, "digest").unionByName(rows.join(hot, "digest", "left_anti").join(cold, "digest", "left").select(*rows.columns, "component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return placed.select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"),
                         F.col("doc_id").eqNullSafe(component).alias("kept"))
