"""Benchmark passages in training texts, found through a distributed positional inverted index.

The index is partitioned by documents: each block of texts has, for every term,
the sorted positions where it stands. A benchmark window is searched from its
rarest term in the block: that term's positions, moved by its offset in the
window, are intersected with the other terms' lists, rarest first. No posting
leaves its block, so frequent terms and frequent passages gather nowhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.tables import if_small, keep, read_table
from ticklake.llm.words import ALPHANUMERIC, slices, split_words

#: Consecutive words of a benchmark item that make a document contaminated.
WINDOW_WORDS = 10
#: Benchmark words searched for at once; a larger benchmark is searched in several passes.
PASS_WORDS = 500_000
#: Distinct benchmark words up to which only their postings are stored; beyond it the index holds all words.
TERMS = 1_000_000

_INDEX = "block long, doc_ids array<long>, text_hashes array<long>, n_words array<int>, terms array<long>, lengths array<int>, gaps binary"


def item_words(items: DataFrame) -> DataFrame:
    """(item_id, words): the hashed words of every benchmark item that has any."""
    def run(batches):
        for batch in batches:
            found = []
            for _, data, bounds in slices(batch["text"]):
                words = split_words(data, bounds, ALPHANUMERIC)
                found += [words.hashes[a:b].view(np.int64) for a, b in zip(words.bounds, words.bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch["item_id"], pa.array(found, pa.list_(pa.int64()))], ["item_id", "words"])

    return items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "item_id string, words array<long>").where("size(words) > 0")


def build_index(docs: DataFrame, terms: np.ndarray | None = None) -> DataFrame:
    """One row per block of texts: its documents, and the positions of every term (or of ``terms`` only).

    Positions count words through the block, one being left out between texts, so
    that no phrase can run from one text into the next.
    """
    def run(batches):
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch["doc_id"]
            for first, data, bounds in slices(batch["text"]):
                words = split_words(data, bounds, ALPHANUMERIC)
                hashes = words.hashes.view(np.int64)
                at = np.arange(len(hashes)) + np.repeat(np.arange(len(bounds) - 1), words.counts)
                if terms is not None and len(terms):
                    near = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                    chosen = terms[near] == hashes
                    hashes, at = hashes[chosen], at[chosen]
                order = np.argsort(hashes, kind="stable")
                own, starts, lengths = np.unique(hashes[order], return_index=True, return_counts=True)
                gaps = np.diff(at[order], prepend=0)
                gaps[starts] = at[order][starts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block], pa.int64()), pa.array([ids.slice(first, len(bounds) - 1).to_pylist()], pa.list_(pa.int64())),
                     pa.array([batch["text_hash"].slice(first, len(bounds) - 1).to_pylist()], pa.list_(pa.int64())),
                     pa.array([words.counts], pa.list_(pa.int32())), pa.array([own], pa.list_(pa.int64())),
                     pa.array([lengths.astype(np.int32)], pa.list_(pa.int32())), pa.array([gaps.astype("<u4").tobytes()], pa.binary())],
                    ["block", "doc_ids", "text_hashes", "n_words", "terms", "lengths", "gaps"])
                block += 1

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string").alias("text")).mapInArrow(run, _INDEX)


class Postings:
    """The positional index of one block."""

    def __init__(self, terms: np.ndarray, lengths: np.ndarray, gaps: np.ndarray):
        self.terms, self.lengths = terms, lengths.astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        sums = np.cumsum(gaps.astype(np.int64))
        before = np.concatenate([[0], sums])[self.starts]
        self.positions = sums - np.repeat(before, self.lengths)
        self.keys = np.repeat(np.arange(len(terms)) << 32, self.lengths) | self.positions

    def find(self, terms: np.ndarray) -> np.ndarray:
        """Numbers of the given terms in this block, or -1."""
        if not len(self.terms):
            return np.full(terms.shape, -1)
        near = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[near] == terms, near, -1)

    def search(self, windows: np.ndarray, sizes: np.ndarray, reach: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(window, start) of each occurrence of the windows, rows of hashed words of which ``sizes`` count.

        With a ``reach``, an occurrence is a proximity match: every other term
        stands at most so many words from where the phrase would have it.
        """
        n, width = windows.shape
        unused = np.arange(width) >= sizes[:, None]
        numbers = self.find(windows)
        whole = np.flatnonzero(((numbers >= 0) | unused).all(1))
        numbers, unused = numbers[whole], unused[whole]
        if not len(whole):
            return whole, whole
        order = np.argsort(np.where(unused, np.iinfo(np.int64).max, self.lengths[numbers]), 1, kind="stable")
        first = numbers[np.arange(len(whole)), order[:, 0]]
        counts = self.lengths[first]
        of = np.repeat(np.arange(len(whole)), counts)
        within = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = self.positions[self.starts[first][of] + within] - order[of, 0]
        of, start = of[start >= 0], start[start >= 0]
        for k in range(1, width):
            offset = order[of, k]
            skip = unused[of, offset]
            low = (numbers[of, offset] << 32) + np.maximum(start + offset - reach, 0)
            found = np.minimum(np.searchsorted(self.keys, low), len(self.keys) - 1)
            there = skip | ((self.keys[found] >= low) & (self.keys[found] <= (numbers[of, offset] << 32) + start + offset + reach))
            of, start = of[there], start[there]
        return whole[of], start


def _windows(items: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the items: hashed words (padded), how many count, and the item's number."""
    rows, sizes, of = [], [], []
    for k, words in enumerate(items):
        if len(words) >= size:
            rows.append(np.lib.stride_tricks.sliding_window_view(words, size))
        else:
            rows.append(np.pad(words, (0, size - len(words)))[None])
        sizes += [min(size, len(words))] * len(rows[-1])
        of += [k] * len(rows[-1])
    return np.concatenate(rows), np.array(sizes), np.array(of)


def search_index(index: DataFrame, items: list[tuple[str, list[int]]], size: int = WINDOW_WORDS, reach: int = 0) -> DataFrame:
    """(block, row, items, hits) of each document with an occurrence: item ids, and the document's words in one."""
    names = np.array([name for name, _ in items], object)
    windows, sizes, of = _windows([np.array(words, np.int64) for _, words in items], size)

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, hits, blocks = [], [], [], []
            for block, counts, terms, lengths, gaps in zip(*(batch[c] for c in ("block", "n_words", "terms", "lengths", "gaps"))):
                index = Postings(terms.values.to_numpy(), lengths.values.to_numpy(), np.frombuffer(gaps.as_buffer(), "<u4"))
                window, start = index.search(windows, sizes, reach)
                if not len(window):
                    continue
                counts = counts.values.to_numpy().astype(np.int64)
                begins = np.cumsum(counts + 1) - counts - 1
                row = np.searchsorted(begins, start, "right") - 1
                covered = np.zeros(int(begins[-1] + counts[-1]) + size + 2, np.int32)
                np.add.at(covered, start, 1)
                np.add.at(covered, start + sizes[window], -1)
                hit = np.flatnonzero(np.cumsum(covered) > 0)
                pairs = np.unique(np.stack([row, of[window]]), axis=1)
                for r in np.unique(row):
                    a, b = np.searchsorted(hit, [begins[r], begins[r] + counts[r]])
                    blocks.append(block.as_py())
                    rows.append(int(r))
                    found.append(list(names[pairs[1, pairs[0] == r]]))
                    hits.append((hit[a:b] - begins[r]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(blocks, pa.int64()), pa.array(rows, pa.int32()), pa.array(found, pa.list_(pa.string())),
                 pa.array(hits, pa.list_(pa.int32()))], ["block", "row", "items", "hits"])

    return index.select("block", "n_words", "terms", "lengths", "gaps").mapInArrow(
        run, "block long, row int, items array<string>, hits array<int>")


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, reach: int = 0) -> DataFrame:
    """(doc_id, text_hash, n_words, hits, items) for every row of ``docs`` (doc_id, text, ...).

    ``hits`` are the positions of the document's words inside any occurrence of
    ``size`` consecutive words of a ``benchmark`` item (item_id, text), or of a
    shorter item's whole text; ``items`` are the sorted ids of those items, as
    strings. Null texts have no words. Items without words match nothing, and a
    null item_id counts as the text "null". ``reach`` asks for proximity matches.
    """
    words = keep(item_words(benchmark), "benchmark-words")
    terms = words.select(F.explode("words").alias("term")).distinct()
    known = np.array([r.term for r in terms.orderBy("term").collect()], np.int64) if terms.count() <= TERMS else None
    index = keep(build_index(docs, known), "positional-index")
    passes = max(1, -(-(words.agg(F.sum(F.size("words"))).first()[0] or 0) // PASS_WORDS))
    found = None
    for k in range(passes):
        items = words.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).collect()
        if items:
            hits = search_index(index, [(r.item_id if r.item_id is not None else "null", r.words) for r in items], size, reach)
            found = hits if found is None else found.union(hits)
    rows = index.select("block", F.posexplode(F.arrays_zip("doc_ids", "text_hashes", "n_words")).alias("row", "doc")).select("block", "row", "doc.*")
    if found is None:
        return rows.select(F.col("doc_ids").alias("doc_id"), F.col("text_hashes").alias("text_hash"), F.col("n_words").cast("long").alias("n_words"),
                           F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    found = keep(found.groupBy("block", "row").agg(
        F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")), "benchmark-hits")
    return rows.join(if_small(found, 400), ["block", "row"], "left").select(
        F.col("doc_ids").alias("doc_id"), F.col("text_hashes").alias("text_hash"), F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("hits", F.array().cast("array<int>")).alias("hits"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which ``documents`` hold passages of ``benchmark`` items, and how much of them."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
