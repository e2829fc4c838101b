"""Write web pages to WARC files packed in ZIP archives, and read single records back.

An archive holds ``archive/data.warc.gz`` and ``indexes/index.cdxj``, both stored without
further compression. The reader parses the archive's central directory, in ZIP64 form too,
finds where the members lie, and reads records by byte range without unpacking anything.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import struct
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintbook.llm.cluster import buckets, opened, ship, staged
from sprintbook.session import new_work_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: An archive is closed after this many bytes of records.
ARCHIVE_BYTES = 1 << 30
#: Payloads from this size on are stored once; later pages refer to the first one.
LEAST_SHARED = 100
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def _plain(url: str) -> str:
    """A URL as one header value: white space and control characters are percent-encoded."""
    return "".join(x if x > " " and x != "\x7f" else "".join(f"%{b:02X}" for b in x.encode()) for x in url)


def _index_key(url: str) -> str:
    """A URL as the first field of an index line: ASCII without white space or a brace that could begin the JSON."""
    return "".join(x if "!" <= x <= "~" and x != "{" else "".join(f"%{b:02X}" for b in x.encode()) for x in url)


def record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member with a response, or with a revisit if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http if refers_to is not None else http + (payload or b"")
    head = [f"WARC/1.1\r\nWARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {_plain(url)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 4, mtime=0)


def parse(member: bytes) -> dict:
    """Read a record back; raises ValueError if a response's payload does not match its digest."""
    data = gzip.decompress(member)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    response = fields["WARC-Type"] == "response"
    if response and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    number = lambda x: int(x) if (x := x.removeprefix("<urn:page:").removesuffix(">")) else None
    return {"page_id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": None if response else number(fields["WARC-Refers-To"]), "payload_bytes": size, "payload_digest": digest,
            "payload": payload if response else None}


class ArchiveWriter:
    """Appends records to one archive; the index is written when it is closed."""

    def __init__(self, sink: io.RawIOBase):
        self.zip = zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED)
        self.member = self.zip.open(zipfile.ZipInfo(DATA), "w", force_zip64=True)
        self.size, self.index = 0, []

    def add(self, url: str | None, digest: str, member: bytes, date: str) -> None:
        stamp = "".join(x for x in date if x.isdigit())
        place = {"url": url, "digest": f"sha256:{digest}", "offset": self.size, "length": len(member), "filename": "data.warc.gz"}
        self.index.append(f"{_index_key(url or '')} {stamp} {json.dumps(place)}\n")
        self.member.write(member)
        self.size += len(member)

    def close(self) -> None:
        self.member.close()
        with self.zip.open(zipfile.ZipInfo(INDEX), "w", force_zip64=True) as index:
            for line in sorted(self.index):
                index.write(line.encode())
        self.zip.close()


def members(file, size: int) -> dict[str, tuple[int, int]]:
    """Where each stored member of an archive lies: name to (first byte, length)."""
    def read(at: int, length: int) -> bytes:
        file.seek(at)
        return file.read(length)

    low = max(0, size - 65557 - 20)
    tail = read(low, size - low)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP archive")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":
        where, = struct.unpack_from("<Q", tail, end - 12)
        length, start = struct.unpack_from("<QQ", read(where, 56), 40)
    directory, at, out = read(start, length), 0, {}
    while at < len(directory):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, named, extra, comment = struct.unpack_from("<IIHHH", directory, at + 20)
        local, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + named].decode()
        more = directory[at + 46 + named:at + 46 + named + extra]
        while len(more) >= 4:
            kind, width = struct.unpack_from("<HH", more)
            if kind == 1:  # the ZIP64 field lists those values that did not fit, in this order
                wide = iter(struct.unpack_from(f"<{width // 8}Q", more, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                local = next(wide) if local == 0xFFFFFFFF else local
            more = more[4 + width:]
        if method == 0:
            own_name, own_extra = struct.unpack_from("<HH", read(local, 30), 26)
            out[name] = local + 30 + own_name + own_extra, packed
        at += 46 + named + extra + comment
    return out


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", least_shared: int = LEAST_SHARED) -> DataFrame:
    """Write (page_id, url, html) to archives in ``folder``; returns their paths.

    Of pages with equal payloads of at least ``least_shared`` bytes, the one with the smallest
    id is stored as response and the others refer to it. A null html is an empty payload. Rows
    that repeat the smallest id are responses too; a page without an id refers to others but
    is never referred to. Each task writes its own files, so a task that runs twice leaves a
    file that no returned path names.
    """
    ship()
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.length("payload").cast("bigint"))
    # Small payloads are never shared; a key of their own keeps the many empty ones apart.
    shared = F.when(F.col("size") >= least_shared, F.col("digest")).otherwise(F.concat(F.lit("page "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(" "), F.xxhash64("url").cast("string")))
    first = pages.where(F.col("size") >= least_shared).groupBy(F.col("digest").alias("shared")).agg(F.min("page_id").alias("first"))
    sent = pages.withColumn("shared", shared).join(first, "shared", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))).select(
        "page_id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), "size", "digest", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = opened(folder)
        store.create_dir(base, recursive=True)
        task, number, writer, stream, paths = TaskContext.get(), 0, None, None, []
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                for page, url, body, size, digest, other in zip(*(c.to_pylist() for c in batch.slice(at, 64).columns)):
                    if writer is None:
                        name = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}-{number}.wacz"
                        stream = store.open_output_stream(f"{base}/{name}")
                        writer, number = ArchiveWriter(stream), number + 1
                        paths.append(f"{folder}/{name}")
                    writer.add(url, digest, record(page, url, body, size, digest, other, date), date)
                    if writer.size >= ARCHIVE_BYTES:
                        writer.close()
                        stream.close()
                        writer = None
        if writer:
            writer.close()
            stream.close()
        yield pa.record_batch([pa.array(paths, pa.string())], names=["path"])

    return staged(sent.mapInArrow(run, "path string"), "archives")


def read_archives(paths: DataFrame) -> DataFrame:
    """All records of the archives named in column path, see ``RECORD``.

    A revisit has no payload of its own; its size and digest are those of the page it refers to.
    """
    ship()

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = opened(path)
                with store.open_input_file(name) as file:
                    where = members(file, file.size())
                    file.seek(where[INDEX][0])
                    lines = file.read(where[INDEX][1]).split(b"\n")
                found = [json.loads(x.split(b" ", 2)[2]) for x in lines if x]
                yield pa.record_batch([pa.array([path] * len(found), pa.string()), pa.array([where[DATA][0] + x["offset"] for x in found], pa.int64()),
                                       pa.array([x["length"] for x in found], pa.int64())], names=["path", "start", "length"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        path = file = None
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                found = []
                for name, start, length in zip(*(c.to_pylist() for c in batch.slice(at, 64).columns)):
                    if name != path:
                        store, inner = opened(name)
                        path, file = name, store.open_input_file(inner)
                    file.seek(start)
                    found.append(parse(file.read(length)))
                yield pa.RecordBatch.from_pylist(found, schema)

    # The index rows are few, but each stands for a record to read, so their number of parts is fixed.
    spread = F.floor(F.col("start") / (4 << 20))
    return (paths.select("path").mapInArrow(entries, "path string, start bigint, length bigint")
            .repartition(buckets(paths.sparkSession), "path", spread).sortWithinPartitions("path", "start").mapInArrow(records, RECORD))


def archived(pages: DataFrame) -> DataFrame:
    """Write the pages to archives in the shared folder and read every record back."""
    return read_archives(write_archives(pages, new_work_dir(pages.sparkSession, "warc")))
