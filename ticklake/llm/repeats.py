"""Exact removal of long byte strings that stand more than once in a corpus.

All windows of a threshold length are grouped by a depth-limited radix sort on
content-defined digits, the most significant first. The first digit is a
fingerprint of the bytes after the window's anchor (its least short hash), which
equal windows share; windows that are alone there are unique, and drop out with
one row for a whole run of neighbours. The second digit covers all windows of a
run at once. Runs that share the first digit only are cut into ever shorter ones,
each with a longer common part as its next digit, down to single windows.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.tables import keep, read_table
from ticklake.llm.words import SLICE_BYTES, mix, powers, text_buffer

#: Bytes of a string that is removed where it stands more than once.
WINDOW_BYTES = 400
#: Most windows of a run in each pass after the first.
PASSES = (32, 8, 1)
#: Bytes hashed to choose an anchor.
ANCHOR_BYTES = 16

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_INVERSES = tuple(pow(b, -1, 1 << 64) for b in _BASES)
_BYTES = np.random.default_rng(11).integers(1, 1 << 63, (2, 256), dtype=np.uint64)


class Spans:
    """Hashes of any byte span of a text, from running sums."""

    def __init__(self, data: np.ndarray, which: int):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[which][data] * powers(_BASES[which], len(data)), out=self._sums[1:])
        self._back = powers(_INVERSES[which], len(data) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._back[start])


def pieces(column: pa.Array, size: int, step: int = SLICE_BYTES):
    """(rows, data, bounds, offset) of runs of texts; a very long text comes in parts that overlap by size - 1 bytes."""
    data, bounds = text_buffer(column)
    first, n = 0, len(bounds) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + step, "right")) - 1)
        if last == first + 1 and bounds[last] - bounds[first] > step:
            for at in range(int(bounds[first]), int(bounds[last]) - size + 1, step):
                end = min(at + step + size - 1, int(bounds[last]))
                yield first, data[at:end], np.array([0, end - at]), at - int(bounds[first])
        else:
            yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first], 0
        first = last


def _anchors(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first, last, anchor) of every run of window starts that share an anchor."""
    reach = size // 2
    n = len(data)
    if n < size:
        return (np.zeros(0, np.int64),) * 4
    spans = Spans(data, 0)
    starts = np.arange(n - ANCHOR_BYTES + 1)
    # High bits order by content, low bits by place, so that the first of equal hashes wins.
    value = spans(starts, starts + ANCHOR_BYTES) >> np.uint64(28) << np.uint64(28) | starts.astype(np.uint64)
    rows = -(-len(value) // reach) + 1
    grid = np.full(rows * reach, np.iinfo(np.uint64).max, np.uint64)
    grid[:len(value)] = value
    grid = grid.reshape(rows, reach)
    after = np.minimum.accumulate(grid[:, ::-1], 1)[:, ::-1].ravel()
    before = np.minimum.accumulate(grid, 1).ravel()
    text = np.repeat(np.arange(len(bounds) - 1), np.maximum(np.diff(bounds) - size + 1, 0))
    skipped = np.concatenate([[0], np.cumsum(np.maximum(np.diff(bounds) - size + 1, 0))])[:-1]
    start = np.arange(len(text)) - skipped[text] + bounds[:-1][text]
    anchor = (np.minimum(after[start], before[start + reach - 1]) & np.uint64((1 << 28) - 1)).astype(np.int64)
    new = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(text, prepend=-1))
    last = start[np.append(new[1:], len(start)) - 1] if len(start) else start
    return text[new], start[new], last, anchor[new]


#: A run of windows: its text (by doc_id and hash), the first and last start, its anchor and two digits.
_RUN = "doc_id long, text_hash long, first int, last int, anchor int, digit long, rest long"


def _run_batch(texts: list[pa.Array], columns: list[np.ndarray]) -> pa.RecordBatch:
    kinds = (np.int32, np.int32, np.int32, np.int64, np.int64)
    return pa.RecordBatch.from_arrays(
        [*texts, *(pa.array(c.view(k) if k == np.int64 else c.astype(k)) for c, k in zip(columns, kinds))],
        [part.split()[0] for part in _RUN.split(", ")])


def window_runs(docs: DataFrame, size: int) -> DataFrame:
    """Every run of neighbouring windows that share an anchor, over (doc_id, text_hash, text)."""
    def run(batches):
        for batch in batches:
            for row, data, bounds, offset in pieces(batch["text"], size):
                text, first, last, anchor = _anchors(data, bounds, size)
                digit = Spans(data, 0)(anchor, anchor + size - size // 2 + 1)
                rest = mix(Spans(data, 1)(first, last + size) + (anchor - first).astype(np.uint64))
                place, taken = offset - bounds[:-1][text], pa.array(text + row)
                yield _run_batch([batch["doc_id"].take(taken), batch["text_hash"].take(taken)],
                                 [first + place, last + place, anchor + place, digit, rest])

    return docs.mapInArrow(run, _RUN)


def shorter_runs(runs: DataFrame, docs: DataFrame, size: int, width: int) -> DataFrame:
    """``runs`` cut at multiples of ``width`` before their anchors, with digits of their longer common part."""
    lists = keep(runs.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("first", "last", "anchor", "digit")).alias("runs")), "open-runs")
    lists = lists.withColumnRenamed("doc_id", "of").withColumnRenamed("text_hash", "hash")
    rows = docs.join(lists, docs["doc_id"].eqNullSafe(lists["of"]) & (docs["text_hash"] == lists["hash"]))

    def run(batches):
        for batch in batches:
            for k, runs in enumerate(batch["runs"]):
                data, _ = text_buffer(batch["text"].slice(k, 1))
                first, last, anchor, digit = (x.to_numpy() for x in runs.values.flatten())
                near, far = (anchor - last) // width, (anchor - first) // width
                of = np.repeat(np.arange(len(first)), far - near + 1)
                part = near[of] + np.arange(len(of)) - np.concatenate([[0], np.cumsum(far - near + 1)])[:-1][of]
                anchor = anchor[of].astype(np.int64)
                begin, end = anchor - part * width, anchor - (part + 1) * width + 1
                first, last = np.maximum(first[of], end), np.minimum(last[of], begin)
                digit = digit[of].view(np.uint64) + part.astype(np.uint64)
                texts = [pa.array([batch[c][k].as_py()] * len(of), pa.int64()) for c in ("doc_id", "text_hash")]
                spans = Spans(data, 1)
                yield _run_batch(texts, [first, last, anchor, mix(spans(begin, end + size) + mix(digit)),
                                         mix(spans(first, last + size) + mix(digit + (anchor - first).astype(np.uint64)))])

    return rows.select("doc_id", "text_hash", "text", "runs").mapInArrow(run, _RUN)


def repeated_spans(docs: DataFrame, size: int = WINDOW_BYTES) -> DataFrame:
    """(doc_id, text_hash, spans): where windows that stand more than once start, over (doc_id, text_hash, text).

    Spans are (first, last) starts. A pass drops runs whose digit is alone and
    settles runs that are equal as a whole. Of each kind of run one goes on to
    the next pass, if its digit has others to compare it with.
    """
    runs, found = keep(window_runs(docs, size), "window-runs"), None
    for width in (*PASSES, 0):
        digits = runs.groupBy("digit").count().where("count > 1").select("digit")
        shared = keep(runs.join(digits, "digit", "left_semi"), "shared-digits")
        kinds = keep(shared.groupBy("digit", "rest").agg(
            F.count("*").alias("n"), F.min(F.struct("doc_id", "text_hash", "first", "last", "anchor")).alias("one")), "kinds-of-run")
        equal = shared.join(kinds.where("n > 1").select("digit", "rest"), ["digit", "rest"], "left_semi").select(
            "doc_id", "text_hash", "first", "last")
        found = equal if found is None else found.union(equal)
        if width:
            several = kinds.groupBy("digit").count().where("count > 1").select("digit")
            runs = keep(shorter_runs(kinds.join(several, "digit", "left_semi").select("digit", "one.*"), docs, size, width), "shorter-runs")
    return found.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def remove_repeats(docs: DataFrame, size: int = WINDOW_BYTES) -> DataFrame:
    """``docs`` (doc_id, text, ...) as (doc_id, n_bytes, removed, kept), without the strings that repeat.

    Every byte covered by a string of ``size`` bytes that also starts anywhere
    else, in any text or the same one, is removed; ``removed`` are the maximal
    runs (start, end) and ``kept`` the remaining bytes. Null counts as empty,
    shorter texts stay whole, and repeated rows remove each other's text.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    found = keep(repeated_spans(texts.where(F.octet_length("text") >= size), size), "repeated-spans")

    def run(batches):
        for batch in batches:
            removed, kept, sizes = [], [], []
            column = batch["text"]
            for k, spans in enumerate(batch["spans"]):
                data, _ = text_buffer(column.slice(k, 1))
                sizes.append(len(data))
                if not spans.is_valid:
                    removed.append([])
                    kept.append(data.tobytes())
                    continue
                first, last = (x.to_numpy().astype(np.int64) for x in spans.values.flatten())
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, first, 1)
                np.add.at(depth, last + size, -1)
                gone = np.concatenate([[False], np.cumsum(depth)[:-1] > 0, [False]])
                edges = np.flatnonzero(np.diff(gone.view(np.int8)))
                removed.append([{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
                kept.append(data[~gone[1:-1]].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])

    found = found.withColumnRenamed("doc_id", "of").withColumnRenamed("text_hash", "hash")
    same = texts["doc_id"].eqNullSafe(found["of"]) & (texts["text_hash"] == found["hash"])
    return texts.join(found, same, "left").select("doc_id", "text", "spans").mapInArrow(
        run, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated strings leaves of each of the ``documents``."""
    found = remove_repeats(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
