"""Lines that repeat, exactly or nearly, across and within documents.

Normalised lines get MinHashes of their eight-byte runs, three to a band. Lines that share one of 30 bands
meet; edit similarity confirms them. One occurrence of each connected group stays. MinHashes are
taken over Arrow batches, which takes a small part of the time that built-in functions need; the rest are
built-in functions.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.groups import linked
from tidewater.llm.storage import briefly_saved, saved

#: Shorter lines recur naturally and stay as they are.
LEAST_WORDS = 5
#: Edits allowed per hundred characters of the longer line.
EDITS = 15
#: A few edits are looked for first, as this takes time in proportion to the length only.
_FEW_EDITS = 16
#: Two lines that share half of their runs of eight bytes, as most do after EDITS in whole words, share a band
#: with a probability of 98 %. Shorter runs recur in unrelated lines: with those that share a tenth of their runs, the
#: pairs that meet by chance, which grow with the square of the lines, would outnumber all others.
RUN, BANDS, ROWS = 8, 30, 3
#: Bytes of lines whose MinHashes are taken at once.
_CHUNK = 1_000_000
#: Characters beyond ASCII that are neither letters nor digits.
_SIGNS = re.compile(r"[^\x00-\x7F\w]")
#: For UTF-8 bytes: digits become 0, other ASCII signs except the line feed a space.
_PLAIN = bytes(b if b > 127 or chr(b).isalpha() or b == 10 else 48 if chr(b).isdigit() else 32 for b in range(256))


def normal_lines(text: str) -> list[bytes]:
    """The lines in lower case, with digits as 0 and one space between runs of letters and digits."""
    text = text.lower()
    if not text.isascii():
        text = _SIGNS.sub(" ", text)
    return [b" ".join(line.split()) for line in text.encode().translate(_PLAIN).split(b"\n")]


def bands(norms: list[bytes]) -> np.ndarray:
    """``BANDS`` keys for each normalised line, of ``RUN`` bytes at least; keys of different bands differ."""
    signs = np.frombuffer(b"\n".join([*norms, b""]), np.uint8)
    ends = np.flatnonzero(signs == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    runs = np.zeros(len(signs) - RUN + 1, np.uint64)
    for k in range(RUN):
        runs = runs << np.uint64(8) | signs[k : k + len(runs)]
    runs = (runs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
    for shift, odd in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        runs = (runs ^ runs >> np.uint32(shift)) * np.uint32(odd)
    # Every second span lies between two lines and is left out.
    spans = np.column_stack([starts, ends - RUN + 1]).ravel()
    draws = np.random.default_rng(1).integers(0, 1 << 32, (BANDS, ROWS, 2), np.uint32)
    out = np.empty((len(norms), BANDS), np.uint64)
    for band, draw in enumerate(draws):
        key = np.full(len(norms), band, np.uint64)
        for mask, factor in draw:
            low = np.minimum.reduceat((runs ^ mask) * (factor | np.uint32(1)), spans)[::2]
            key = (key ^ low) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        out[:, band] = key
    return out.view(np.int64)


def normalised(docs: DataFrame) -> DataFrame:
    """``doc_id, line`` (from 0), ``digest`` and ``norm`` (the normalised line) of lines that are long enough."""

    def run(batches):
        for batch in batches:
            doc_ids, numbers, norms = [], [], []
            for doc_id, text in zip(*(batch.column(i).to_pylist() for i in range(2)), strict=True):
                for number, norm in enumerate(normal_lines(text or "")):
                    if norm.count(b" ") + 1 >= LEAST_WORDS:
                        doc_ids.append(doc_id)
                        numbers.append(number)
                        norms.append(norm)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(numbers, pa.int32()),
                 pa.array([xxhash.xxh3_128_digest(n) for n in norms], pa.binary()), pa.array(norms, pa.binary()).cast(pa.string())],
                ["doc_id", "line", "digest", "norm"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, line int, digest binary, norm string")


def with_bands(texts: DataFrame) -> DataFrame:
    """``id, norm`` with the ``bands`` of each line."""

    def rows(ids, norms):
        ends = np.arange(len(norms) + 1, dtype=np.int32) * BANDS
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(norms, pa.binary()).cast(pa.string()),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(bands(norms).ravel()))], ["id", "norm", "bands"])

    def run(batches):
        for batch in batches:
            ids, norms, size = [], [], 0
            for line, norm in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                ids.append(line)
                norms.append(norm)
                size += len(norm)
                if size > _CHUNK:
                    yield rows(ids, norms)
                    ids, norms, size = [], [], 0
            if ids:
                yield rows(ids, norms)

    return texts.select("id", "norm").mapInArrow(run, "id long, norm string, bands array<long>")


def _similar(a: Column, b: Column) -> Column:
    """Whether two structs ``norm, bands`` share a band and have few edits between them."""
    met = F.arrays_overlap(a["bands"], b["bands"])
    a, b = a["norm"], b["norm"]
    most = F.floor(F.greatest(F.length(a), F.length(b)) * EDITS / 100).cast("int")

    def within(edits: Column) -> Column:
        return F.call_function("levenshtein", a, b, edits) >= 0  # -1: more edits than that

    return met & (within(F.least(most, F.lit(_FEW_EDITS))) | within(most))


def _search(blocks: DataFrame) -> DataFrame:
    found = F.flatten(F.transform("left", lambda x: F.transform(
        F.filter("right", lambda y: (x.component != y.component) & _similar(x["data"], y["data"])),
        lambda y: F.struct(x.id.alias("a"), y.id.alias("b")))))
    # Edit distances take long for few bytes, so the rows are dealt to all tasks, and not merged by size.
    tasks = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A plain explode would add a filter that computes all distances once more.
    return blocks.repartition(tasks).select(F.explode_outer(found).alias("link")).where("link is not null").select("link.a", "link.b")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line, first_doc_id, first_line, kept`` of every line that belongs to a group of several.

    The occurrence with the smallest doc_id and line number is kept. Lines under ``LEAST_WORDS`` words, null texts
    and rows without doc_id take no part; repeated rows with one doc_id are the same occurrence. Other columns are
    ignored.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    with briefly_saved(normalised(docs), "lines") as lines:
        # Different lines get short numbers, as every one of them is sent along with each of its bands.
        numbered = lines.select("digest", "norm").distinct().withColumn("id", F.monotonically_increasing_id())
        with briefly_saved(numbered, "texts") as texts:
            placed = saved(lines.select("doc_id", "line", "digest").join(texts.select("digest", "id"), "digest").drop("digest"), "placed")
            # Both sides read the same shuffle files, and a line is kept at the first other one that shares a band.
            keyed = with_bands(texts).select("id", F.explode("bands").alias("key"))
            keyed = saved(keyed.alias("a").join(
                keyed.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.id") != F.col("b.id")), "left_semi"), "shared")
            met = texts.join(keyed.select("id").distinct(), "id", "left_semi")
            # Half of each band is enough to tell whether two lines share one.
            short = F.transform("bands", lambda band: F.shiftright(band, 32).cast("int"))
            data = saved(with_bands(met).select("id", F.struct("norm", short.alias("bands")).alias("data")), "met")
    groups = linked(
        keyed.join(data.select("id", F.length("data.norm").alias("size")), "id"), data,
        lambda found: found.where(_similar(F.col("a_data"), F.col("b_data"))).select("a", "b"),
        _search,
        100 - EDITS,
        lambda size: F.lit(1))
    placed = placed.join(groups, "id", "left").select("doc_id", "line", F.coalesce("component", "id").alias("group"))
    first = placed.groupBy("group").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return placed.join(first, "group").select(
        "doc_id", "line", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line").alias("first_line"),
        (F.struct("doc_id", "line") == F.col("first")).alias("kept"))


def _free(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column is called so."""
    while name in docs.columns:
        name = f"_{name}"
    return name


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, but only the first kept occurrence of each repeated line in ``text``.

    Rows are told apart by numbers of their own, so missing and repeated doc_ids make no difference.
    """
    row, dropped = _free(docs, "_row"), _free(docs, "_dropped")
    rows = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    repeats = repeated_lines(rows.select(F.col(row).alias("doc_id"), "text")).where("not kept")
    repeats = repeats.groupBy(F.col("doc_id").alias(row)).agg(F.collect_set("line").alias(dropped))
    lines = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(dropped, i))
    text = F.when(F.col(dropped).isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    return rows.join(repeats, row, "left").withColumn("text", text).select(*docs.columns)
