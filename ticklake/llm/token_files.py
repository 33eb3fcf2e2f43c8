"""Token ids of a corpus in compact binary files with Elias-Fano document boundaries.

A file holds whole documents in ascending doc_id order:

====================  ======================================================
16 x 8 bytes          header: magic, version, bytes per id, part, block,
                      documents, ids, null doc_ids, first doc_id, and the
                      low-bit width and byte sizes of the two sequences
ids                   all ids, concatenated, 2 or 4 bytes each
boundaries, doc_ids   two Elias-Fano sequences: packed low bits, the high
                      bits in unary, and the place of every 256th one bit
1 byte                line feed
====================  ======================================================

The ids can be memory-mapped, and a document's bounds are found from the select
samples without a table of 64-bit offsets.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.llm.tables import if_small, keep, read_table
from ticklake.llm.tokens import PartEncoder, groups
from ticklake.session import run_folder

MAGIC, VERSION, HEADER, SAMPLED = 0x454C4946414E4F31, 1, 16, 256
#: Ids after which a file is closed; a longer document has a file of its own.
FILE_IDS = 4_000_000


class EliasFano:
    """A non-decreasing sequence of non-negative integers in about 2 + log2(largest / count) bits each."""

    def __init__(self, count: int, width: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.count, self.width, self.low, self.high, self.samples = count, width, low, high, samples

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.uint64)
        n = len(values)
        width = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, width, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), ones[::SAMPLED].astype("<u4"))

    def _low(self, first: int, n: int) -> np.ndarray:
        if not self.width:
            return np.zeros(n, np.int64)
        at, end = first * self.width, (first + n) * self.width
        bits = np.unpackbits(self.low[at // 8:(end + 7) // 8], bitorder="little")[at % 8:at % 8 + n * self.width]
        return bits.reshape(n, self.width).astype(np.int64) @ (1 << np.arange(self.width, dtype=np.int64))

    def __getitem__(self, i: int) -> int:
        """One value: jump to the sampled one bit before it, and count on from there."""
        at = int(self.samples[i // SAMPLED])
        left, byte = i % SAMPLED, at // 8
        rest = np.unpackbits(self.high[byte:byte + 64], bitorder="little")
        rest[:at % 8] = 0
        while (found := int(rest.sum())) <= left:
            left, byte = left - found, byte + 64
            rest = np.unpackbits(self.high[byte:byte + 64], bitorder="little")
        one = byte * 8 + int(np.flatnonzero(rest)[left])
        return (one - i << self.width) + int(self._low(i, 1)[0])

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return (ones - np.arange(self.count) << self.width) + self._low(0, self.count)

    def parts(self) -> list[bytes]:
        return [self.low.tobytes(), self.high.tobytes(), self.samples.tobytes()]


def pack(part: int, block: int, doc_ids: list[int | None], ids: list[bytes], width: int) -> bytes:
    """The bytes of one file, from each document's ids (little-endian, 32 bits each)."""
    ends = np.cumsum([0, *(len(x) // 4 for x in ids)])
    known = [d for d in doc_ids if d is not None]
    first = known[0] if known else 0
    bounds, names = EliasFano.of(ends), EliasFano.of(np.array([d - first for d in known], np.uint64))
    stored = np.frombuffer(b"".join(ids), "<u4").astype("<u2" if width == 2 else "<u4").tobytes()
    sizes = [len(x) for s in (bounds, names) for x in s.parts()]
    header = np.array([MAGIC, VERSION, width, part, block, len(doc_ids), ends[-1], len(doc_ids) - len(known), first,
                       bounds.width, names.width, *sizes[:2], *sizes[3:5], 0], "<i8")
    return b"".join([header.tobytes(), stored, *bounds.parts(), *names.parts()])


class TokenFile:
    """One file: documents by their number, or all at once."""

    def __init__(self, content: bytes | memoryview):
        h = [int(x) for x in np.frombuffer(content, "<i8", HEADER)]
        if h[0] != MAGIC or h[1] != VERSION:
            raise ValueError("not a token file of this version")
        self.part, self.block, self.documents, self.n_ids = h[3:7]
        at = HEADER * 8
        self.ids = np.frombuffer(content, f"<u{h[2]}", self.n_ids, at)
        at += self.n_ids * h[2]
        found = []
        for count, width, low, high in ((self.documents + 1, h[9], h[11], h[12]), (self.documents - h[7], h[10], h[13], h[14])):
            samples = -(-count // SAMPLED)
            found.append(EliasFano(count, width, np.frombuffer(content, np.uint8, low, at),
                                   np.frombuffer(content, np.uint8, high, at + low),
                                   np.frombuffer(content, "<u4", samples, at + low + high)))
            at += low + high + 4 * samples
        self.bounds, self._names, self._nulls, self._first = *found, h[7], h[8]

    def __getitem__(self, i: int) -> np.ndarray:
        return self.ids[self.bounds[i]:self.bounds[i + 1]]

    def doc_ids(self) -> list[int | None]:
        return [None] * self._nulls + [int(x) + self._first for x in self._names.values()]


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> PartEncoder:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return PartEncoder(tokenizer)


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = 0) -> None:
    """Encode every text of ``docs`` (doc_id, text, ...) into files in ``folder``, ``end_id`` after each.

    ``tokenizer_json`` is the text of a byte-level tokenizer file of the
    tokenizers library; strings of its special tokens count as plain text. A null
    text is empty, a null doc_id comes first, and repeated rows are all written.
    """
    import json

    model = json.loads(tokenizer_json)
    largest = max([end_id, *model["model"]["vocab"].values(), *(t["id"] for t in model.get("added_tokens", []))])
    width, end = 2 if largest < 1 << 16 else 4, np.array([end_id], "<u4").tobytes()

    def run(batches):
        part, block, names, ids, size = TaskContext.get().partitionId(), 0, [], [], 0
        encode = _encoder(tokenizer_json)
        for batch in batches:
            own, row = batch["doc_id"].to_pylist(), 0
            for texts in groups(batch["text"].to_pylist()):
                for found in encode(texts):
                    names.append(own[row])
                    ids.append(found + end)
                    row, size = row + 1, size + len(found) // 4 + 1
                    if size >= FILE_IDS:
                        yield pa.RecordBatch.from_pydict({"content": pa.array([pack(part, block, names, ids, width)], pa.binary())})
                        block, names, ids, size = block + 1, [], [], 0
        if names:
            yield pa.RecordBatch.from_pydict({"content": pa.array([pack(part, block, names, ids, width)], pa.binary())})

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    # The text writer puts a line feed after each value and leaves its bytes as they are.
    ordered.mapInArrow(run, "content binary").select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1).text(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files of ``folder``."""
    def run(batches):
        for batch in batches:
            for content in batch["content"]:
                file = TokenFile(memoryview(content.as_buffer()))
                bounds = file.bounds.values()
                sums = [zlib.crc32(file.ids[a:b].astype("<u4").tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
                n = file.documents
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file.part] * n, pa.int64()), pa.array([file.block] * n, pa.int64()), pa.array(file.doc_ids(), pa.int64()),
                     pa.array(bounds[:-1], pa.int64()), pa.array(np.diff(bounds), pa.int64()), pa.array(sums, pa.int64())],
                    ["part", "block", "doc_id", "start", "n_tokens", "ids_crc32"])

    found = keep(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("content").mapInArrow(
        run, "part long, block long, doc_id long, start long, n_tokens long, ids_crc32 long"), "token-documents")
    files = found.groupBy("part", "block").agg(F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = files.select("part", "block", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return found.join(if_small(files, 48), ["part", "block"]).select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def read_file(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_file_report(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode ``documents`` to token files and list every document as read back from them.

    ``tokenizer`` is the path of a tokenizer file, byte_bpe_50k.json in the folder TOKENIZER_DIR unless given.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = run_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), out, read_file(path))
    return read_token_files(spark, out)
