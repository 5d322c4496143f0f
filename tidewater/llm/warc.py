"""Web archives packaged as ZIP files, read record by record without unpacking.

Each archive holds the WARC records and an index of them as stored (uncompressed) members. A
reader parses the ZIP's central directory, with its ZIP64 form, to find both, and then reads
single records by their byte ranges. Paths may lie in any file system that pyarrow opens.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import saved, shared_path

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Payloads under so many bytes are always stored, as a reference would take as much space.
LEAST_SHARED = 100
_SPAN = 2000
_FULL16, _FULL32 = 0xFFFF, 0xFFFFFFFF


def _urn(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member: the response, or a revisit of the one with this payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _urn(page_id),
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers["WARC-Refers-To"] = _urn(refers_to)
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return gzip.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a gzip member."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    warc = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def _write(folder: str, date: str):
    def run(batches):
        out, archive, index, at = None, None, [], 0
        path = f"{folder}/pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.wacz"  # each attempt its own
        for batch in batches:
            for page in batch.to_pylist():
                if out is None:
                    files, name = fs.FileSystem.from_uri(path)
                    files.create_dir(name.rpartition("/")[0], recursive=True)
                    out = files.open_output_stream(name)
                    archive = zipfile.ZipFile(out, "w", zipfile.ZIP_STORED, allowZip64=True)
                    member = archive.open(RECORDS, "w", force_zip64=True)
                data = record(page["page_id"], page["url"], page["html"].encode(), page["digest"], page["refers_to"], date)
                member.write(data)
                index.append({"page_id": page["page_id"], "offset": at, "length": len(data), "refers_to": page["refers_to"]})
                at += len(data)
        if out is not None:
            member.close()
            archive.writestr(INDEX, "".join(json.dumps(x) + "\n" for x in index))
            archive.close()
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([len(index)], pa.int64())], ["path", "records"])

    return run


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as archives under ``folder``; returns ``path, records``.

    Of pages with one payload of ``LEAST_SHARED`` bytes or more, that with the smallest page_id is stored and
    the others become revisits of it; rows that repeat this page_id are stored too. A null html is an empty
    payload. A null page_id only counts as smallest if the payload has no other.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2(F.encode("html", "UTF-8"), 256))
    first = (
        pages.where(F.octet_length("html") >= LEAST_SHARED).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
    )
    refers_to = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    rows = pages.join(first.drop("n"), "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))
    # Written out, so that the archives of the attempts that count stay the ones that are listed.
    return saved(rows.mapInArrow(_write(folder, date), "path string, records long"), "archives")


class StoredZip:
    """The stored members of a ZIP file, found through its central directory and read by range."""

    def __init__(self, path: str):
        files, name = fs.FileSystem.from_uri(path)
        self.file = files.open_input_file(name)
        size = self.file.size()
        tail = self.read(max(0, size - 66_000), min(size, 66_000))
        at = tail.rfind(b"PK\x05\x06")
        if at < 0:
            raise ValueError(f"{path} has no ZIP directory")
        count, length, start = struct.unpack("<H2L", tail[at + 10 : at + 20])
        if _FULL16 == count or _FULL32 in (length, start):
            locator = tail.rfind(b"PK\x06\x07", 0, at)
            end = self.read(struct.unpack("<Q", tail[locator + 8 : locator + 16])[0], 56)
            count, length, start = struct.unpack("<3Q", end[32:56])
        directory, at, self.members = self.read(start, length), 0, {}
        for _ in range(count):
            method, packed, full, name_size, extra_size, note_size, offset = struct.unpack(
                "<H8x2L3H8xL", directory[at + 10 : at + 46])
            name = directory[at + 46 : at + 46 + name_size].decode()
            extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
            full, packed, offset = self._zip64(extra, full, packed, offset)
            if method:
                raise ValueError(f"{name} in {path} is compressed")
            self.members[name] = (offset, packed)
            at += 46 + name_size + extra_size + note_size

    @staticmethod
    def _zip64(extra: bytes, *values: int) -> list[int]:
        """``values`` with those that don't fit 32 bits taken from the ZIP64 field."""
        while extra:
            kind, size = struct.unpack("<2H", extra[:4])
            if kind == 1:
                wide = iter(struct.unpack(f"<{size // 8}Q", extra[4 : 4 + size // 8 * 8]))
                return [next(wide) if v == _FULL32 else v for v in values]
            extra = extra[4 + size :]
        return list(values)

    def read(self, start: int, length: int) -> bytes:
        self.file.seek(start)
        return self.file.read(length)

    def member(self, name: str) -> tuple[int, int]:
        """Where the member's data start, and their length."""
        offset, length = self.members[name]
        name_size, extra_size = struct.unpack("<2H", self.read(offset + 26, 4))
        return offset + 30 + name_size + extra_size, length


def _read(batches):
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact"]
    for batch in batches:
        for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            archive, rows = StoredZip(path), []
            index = archive.read(*archive.member(INDEX)).splitlines()[start : start + _SPAN]
            records, _ = archive.member(RECORDS)
            for entry in map(json.loads, index):
                warc, http, payload = parse_record(archive.read(records + entry["offset"], entry["length"]))
                size, digest = int(http["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha256:")
                stated = size, digest
                if warc["WARC-Type"] != "revisit":
                    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                rows.append((entry["page_id"], size, digest, warc["WARC-Type"], entry["refers_to"], (size, digest) == stated))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def read_archives(archives: DataFrame) -> DataFrame:
    """A row per record of ``archives`` (``path, records``): ``page_id, payload_bytes, payload_digest`` (SHA-256) of
    the payload as read, or for revisits as stated by the record, ``record_type, refers_to`` and ``intact`` (the payload
    matches what the record states)."""
    spans = archives.select("path", F.explode(F.sequence(F.lit(0), F.col("records") - 1, F.lit(_SPAN))).alias("start"))
    # The list of spans is small, so without a number of tasks it would be merged into one.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return spans.repartition(tasks, "path", "start").mapInArrow(
        _read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, intact boolean")


def archived(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives in the shared folder and read them back."""
    return read_archives(write_archives(pages, shared_path(pages.sparkSession, "warc")))
