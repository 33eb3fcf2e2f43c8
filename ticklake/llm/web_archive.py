"""Web pages in ZIP-packaged WARC archives: write them, and read single records by byte range.

An archive is a ZIP file (with ZIP64 fields) whose members are stored as they
are: ``archive/data.warc.gz``, one gzip member for each record, and
``indexes/index.cdx``, a line "offset length" for each of them. A reader needs
the directories, the index, and then only the bytes of the records it wants.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.llm.tables import if_small, keep, read_table
from ticklake.session import run_folder

#: Compressed bytes after which an archive is closed.
ARCHIVE_BYTES = 32 << 20
_DATA, _INDEX = "archive/data.warc.gz", "indexes/index.cdx"
_WIDE = 0xFFFFFFFF


def write_zip(members: dict[str, bytes], comment: bytes = b"") -> bytes:
    """A ZIP file of stored members, with all sizes and offsets in ZIP64 fields."""
    out, central, at = [], [], 0
    for name, data in members.items():
        sizes, crc = struct.pack("<QQ", len(data), len(data)), zlib.crc32(data)
        common = struct.pack("<HHHHHIIIHH", 45, 0x800, 0, 0, 0x21, crc, _WIDE, _WIDE, len(name), 20)
        local = b"PK\3\4" + common + name.encode() + struct.pack("<HH", 1, 16) + sizes
        common = common[:-2] + struct.pack("<H", 28)
        central.append(b"PK\1\2" + struct.pack("<H", 45) + common + struct.pack("<HHHII", 0, 0, 0, 0, _WIDE)
                       + name.encode() + struct.pack("<HH", 1, 24) + sizes + struct.pack("<Q", at))
        out += [local, data]
        at += len(local) + len(data)
    size, n = sum(map(len, central)), len(members)
    end = b"PK\6\6" + struct.pack("<QHHIIQQQQ", 44, 45, 45, 0, 0, n, n, size, at)
    locator = b"PK\6\7" + struct.pack("<IQI", 0, at + size, 1)
    last = b"PK\5\6" + struct.pack("<HHHHIIH", 0, 0, 0xFFFF, 0xFFFF, _WIDE, _WIDE, len(comment)) + comment
    return b"".join([*out, *central, end, locator, last])


class ZipRanges:
    """The stored members of a ZIP file, read through ``fetch(start, end)``."""

    def __init__(self, fetch: Callable[[int, int], bytes], size: int):
        self._fetch = fetch
        tail_at = max(0, size - 22 - 0xFFFF - 20)
        tail = bytes(fetch(tail_at, size))
        end = tail.rfind(b"PK\5\6")
        if end < 0:
            raise ValueError("no ZIP directory")
        entries, length, start = struct.unpack_from("<HII", tail, end + 10)
        if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":
            wide, = struct.unpack_from("<Q", tail, end - 12)
            entries, length, start = struct.unpack("<QQQ", bytes(fetch(wide + 32, wide + 56)))
        self.members: dict[str, tuple[int, int, int]] = {}
        directory, at = bytes(fetch(start, start + length)), 0
        for _ in range(entries):
            method, = struct.unpack_from("<H", directory, at + 10)
            packed, full, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
            offset, = struct.unpack_from("<I", directory, at + 42)
            name = directory[at + 46:at + 46 + name_size].decode()
            extra, left = directory[at + 46 + name_size:at + 46 + name_size + extra_size], []
            while len(extra) >= 4:
                tag, n = struct.unpack_from("<HH", extra)
                if tag == 1:
                    left = list(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                extra = extra[4 + n:]
            full, packed, offset = (left.pop(0) if x == _WIDE and left else x for x in (full, packed, offset))
            self.members[name] = (offset, packed, method)
            at += 46 + name_size + extra_size + note_size

    def read(self, name: str, start: int = 0, length: int | None = None) -> bytes:
        """Bytes of a stored member, or of a range of it."""
        offset, size, method = self.members[name]
        if method:
            raise ValueError(f"{name} is compressed, not stored")
        name_size, extra_size = struct.unpack("<HH", bytes(self._fetch(offset + 26, offset + 30)))
        begin = offset + 30 + name_size + extra_size
        return bytes(self._fetch(begin + start, begin + (size if length is None else min(size, start + length))))


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One gzip member with a response, or a revisit that names the page with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (b"" if refers_to else payload)
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
             f"WARC-Date: {date}", "WARC-Target-URI: " + " ".join((url or f"urn:page:{page_id}").split()),
             f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}", "Content-Type: application/http; msgtype=response"]
    if refers_to:
        lines += [f"WARC-Refers-To: {refers_to}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    return pack.compress(head + block + b"\r\n\r\n") + pack.flush()


def read_record(member: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of a record."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = lambda part: {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in part.decode().split("\r\n")[1:])}
    warc = fields(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def read_archive(fetch: Callable[[int, int], bytes], size: int) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """All records of an archive, each read by its own range."""
    archive = ZipRanges(fetch, size)
    for line in archive.read(_INDEX).splitlines():
        offset, length = map(int, line.split())
        yield read_record(archive.read(_DATA, offset, length))


def mark_revisits(pages: DataFrame) -> DataFrame:
    """(page_id, url, html, refers_to): the record id of the page with the same payload and the smallest page_id.

    It is null for that page itself. A null page_id counts as the smallest; of
    rows that repeat that page, one is the response.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    repeated = keep(pages.groupBy("digest", "page_id").count().groupBy("digest").agg(
        F.min(F.struct("page_id", "count")).alias("one"), F.sum("count").alias("n")).where("n > 1").select("digest", "one"), "repeated-payloads")
    marked = pages.join(if_small(repeated, 120), "digest", "left")
    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("one.page_id").cast("string"), F.lit("")), F.lit(">"))
    first = F.col("page_id").eqNullSafe(F.col("one.page_id"))
    columns = "page_id", "url", "html"
    if repeated.where("one.count > 1").isEmpty():
        return marked.select(*columns, F.when(F.col("one").isNotNull() & ~first, name).alias("refers_to"))
    twins = first & F.coalesce(F.col("one.count") > 1, F.lit(False))
    number = F.row_number().over(Window.partitionBy("digest").orderBy("url"))
    return marked.where(~twins).select(*columns, F.when(F.col("one").isNotNull() & ~first, name).alias("refers_to")).union(
        marked.where(twins).withColumn("number", number).select(*columns, F.when(F.col("number") > 1, name).alias("refers_to")))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html, ...) into archives in ``folder``; null html is empty."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def close(records: list[bytes]) -> pa.RecordBatch:
        index, at = [], 0
        for record in records:
            index.append(f"{at} {len(record)}\n")
            at += len(record)
        # The text writer ends each value with a line feed; the ZIP comment claims it.
        content = write_zip({_DATA: b"".join(records), _INDEX: "".join(index).encode()}, b"\n")[:-1]
        return pa.RecordBatch.from_pydict({"content": pa.array([content], pa.binary())})

    def run(batches):
        records, size = [], 0
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))):
                page_id, url, html, refers_to = (x.as_py() for x in row)
                records.append(write_record(page_id, url, html.encode(), refers_to, date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield close(records)
                    records, size = [], 0
        if records:
            yield close(records)

    mark_revisits(pages).mapInArrow(run, "content binary").select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to) of every record in ``folder``.

    A revisit has no payload of its own; its size and digest are the full payload's.
    """
    def run(batches):
        kind = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                          ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
        number = lambda name: int(digits) if (digits := name[10:-1]) else None
        for batch in batches:
            for content in batch["content"]:
                data, rows = memoryview(content.as_buffer()), []
                for warc, http, payload in read_archive(lambda a, b: data[a:b], len(data)):
                    digest, revisit = warc["warc-payload-digest"].removeprefix("sha1:"), warc["warc-type"] == "revisit"
                    if not revisit and base32_sha1(payload) != digest:
                        raise ValueError(f"damaged payload in {warc['warc-record-id']}")
                    rows.append((number(warc["warc-record-id"]), warc["warc-target-uri"], None if revisit else payload,
                                 int(http["content-length"]), digest, warc["warc-type"], number(warc["warc-refers-to"]) if revisit else None))
                yield pa.RecordBatch.from_pylist([dict(zip(kind.names, r)) for r in rows], kind)

    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("content").mapInArrow(
        run, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all ``pages`` and list every record as read back."""
    out = run_folder(spark, "web-archives")
    write_archives(read_table(spark, folder, "pages"), out)
    return read_archives(spark, out).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
