"""Near-duplicate documents: MinHash with tensored banding, confirmed on full shingle sets."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.tables import components, if_small, keep, read_table
from ticklake.llm.words import SPACED, mix, shingles, slices, split_words

#: Words in a shingle, and the share of common shingles (percent) that links two documents.
SHINGLE_WORDS, SIMILAR_PERCENT = 5, 75
#: Two collections of BANDS bands of ROWS minhashes each. Pairing every band of one with every band of
#: the other gives BANDS**2 table keys from 2 * BANDS * ROWS minhashes. A pair of similarity s shares a
#: key with probability (1 - (1 - s**ROWS)**BANDS)**2: 0.9997 at 0.75, 0.015 at 0.2.
BANDS, ROWS = 16, 3
#: Documents, and shingles, that one comparison task holds of each of its two blocks.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 400, 1 << 20

_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, (2, 2 * BANDS * ROWS), dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Per run of texts: all shingle hashes, each text's range, and each text's distinct hashes in order."""
    for _, data, bounds in slices(column):
        hashes, ranges, _ = shingles(split_words(data, bounds, SPACED), size)
        yield hashes, ranges, [np.unique(hashes[a:b]) for a, b in zip(ranges[:-1], ranges[1:])]


def digest(distinct: np.ndarray) -> bytes:
    return hashlib.blake2b(distinct.tobytes(), digest_size=16).digest()


def _bands(hashes: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """One row per text that has shingles: its 2 * BANDS band keys, each tied to its band."""
    starts = ranges[:-1][np.diff(ranges) > 0]
    keys = np.zeros((len(starts), 2 * BANDS), np.uint64)
    for k in range(_SEEDS.shape[1] if len(starts) else 0):
        least = np.minimum.reduceat((hashes ^ _SEEDS[0, k]) * _SEEDS[1, k], starts)
        keys[:, k // ROWS] = mix(keys[:, k // ROWS] + least + np.uint64(k + 1))
    return keys


def signatures(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_id, n_shingles, digest, bands) of every row of (doc_id, text).

    ``digest`` names the set of distinct shingles: equal sets have equal digests.
    A text without words has no digest and no bands.
    """
    def run(batches):
        for batch in batches:
            counts, names, lists = [], [], []
            for hashes, ranges, sets in shingle_sets(batch["text"], size):
                keys = iter(_bands(hashes, ranges).view(np.int64))
                for own in sets:
                    counts.append(len(own))
                    names.append(digest(own) if len(own) else None)
                    lists.append(next(keys) if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_id"], pa.array(counts, pa.int64()), pa.array(names, pa.binary()),
                 pa.array(lists, pa.list_(pa.int64()))], ["doc_id", "text_id", "n_shingles", "digest", "bands"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text").mapInArrow(
        run, "doc_id long, text_id long, n_shingles long, digest binary, bands array<long>")


def candidate_clusters(nodes: DataFrame) -> DataFrame:
    """(node, component) over all (node, bands) that share a table key, directly or through others.

    Bands that nobody shares cannot make a shared key, so they go first; only
    documents left with a band on both sides form keys.
    """
    bands = nodes.select("node", F.posexplode("bands").alias("at", "band"))
    shared = bands.groupBy("band").count().where("count > 1").select("band")
    halves = bands.join(shared, "band", "left_semi").groupBy("node").agg(
        F.collect_set(F.when(F.col("at") < BANDS, F.col("band"))).alias("a"),
        F.collect_set(F.when(F.col("at") >= BANDS, F.col("band"))).alias("b"))
    keys = keep(halves.select("node", F.explode("a").alias("a"), "b").select(
        "node", "a", F.explode("b").alias("b")).select("node", F.xxhash64("a", "b").alias("key")), "table-keys")
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("top")).where("hub < top")
    return components(keys.join(hubs.select("key", "hub"), "key").where("node != hub").select(
        F.col("node").alias("a"), F.col("hub").alias("b")).distinct())


def linked_sets(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> np.ndarray:
    """Which sets of two blocks (or within one) are similar: an exact count of common members of all pairs."""
    sets = left + (right or [])
    sizes = np.array([len(s) for s in sets], np.int64)
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(np.where(times > 1, np.arange(len(values)), len(values))[column], kind="stable")
    order = order[:int((times[column] > 1).sum())]
    owner, column = owner[order], np.unique(column[order], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], column[a:b] - first] = 1
        if right is None:
            common += has @ has.T
        else:
            common[:len(left), len(left):] += has[:len(left)] @ has[len(left):].T
    common = common.astype(np.int64)
    near = (100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)) & (common > 0)
    return near | near.T


def _joined(near: np.ndarray) -> list[tuple[int, int]]:
    """(first member, member) for each connected group of a symmetric link matrix."""
    free, out = np.ones(len(near), bool), []
    for root in range(len(near)):
        if free[root]:
            free[root] = False
            front = np.array([root])
            while len(front):
                front = np.flatnonzero(near[front].any(0) & free)
                free[front] = False
                out += [(root, int(x)) for x in front]
    return out


def confirmed_links(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between digests that connect exactly what full shingle sets connect.

    All members of a cluster are compared, in blocks: a large cluster is dealt
    over many tasks, and each returns at most one link per document it saw.
    """
    blocks = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = keep(members.join(blocks, "component"), "members")
    chosen = docs.select("doc_id", F.xxhash64("text").alias("text_id"), "text").join(
        if_small(members.withColumnRenamed("doc_id", "own_id"), 120), "text_id").where("doc_id <=> own_id")

    def sets(batches):
        for batch in batches:
            own = [s for _, _, found in shingle_sets(batch["text"], size) for s in found]
            same = pa.array([digest(s) == d for s, d in zip(own, batch["digest"].to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch["component"], batch["blocks"], batch["digest"], pa.array([s.tobytes() for s in own], pa.binary())],
                ["component", "blocks", "digest", "members"]).filter(same)

    placed = chosen.select("component", "blocks", "digest", "text").mapInArrow(
        sets, "component long, blocks int, digest binary, members binary")
    own = F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int")
    placed = placed.withColumn("block", own).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).withColumns(
        {"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("blocks", "other")

    def compare(table: pa.Table) -> pa.Table:
        names, of = table["digest"].to_pylist(), table["block"].to_numpy()
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        found = [np.frombuffer(x, np.uint64) for x in table["members"].to_pylist()]
        first, second = np.flatnonzero(of == i), np.flatnonzero(of == j) if i != j else []
        pairs = []
        if len(found) > 1 and len(first) and (i == j or len(second)):
            at = [*first, *second]
            near = linked_sets([found[k] for k in first], [found[k] for k in second] if i != j else None, percent)
            pairs = [(names[at[a]], names[at[b]]) for a, b in _joined(near)]
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.binary()), "b": pa.array([b for _, b in pairs], pa.binary())})

    return placed.groupBy("component", "i", "j").applyInArrow(compare, "a binary, b binary").where("a != b")


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(doc_id, text_hash, n_shingles, component, component_id, kept) for every row of ``docs`` (doc_id, text, ...).

    Documents are linked if ``percent`` of their distinct shingles are common to
    both; a component is named by its smallest doc_id, and that document is kept.
    ``component`` tells components apart whatever their doc_ids are.
    Null and wordless texts are linked with nothing and have no component. Rows that repeat a doc_id
    are judged by their own texts. A null doc_id never names a component that
    has another one; if all are null, component_id is null and all are kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = keep(signatures(docs, size), "signatures")
    sets = rows.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("least_id"), F.min(F.struct("text_id", "doc_id")).alias("one"),
        F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    sets = keep(sets.select("digest", F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("long").alias("node"),
                            "least_id", "one.*", "n_shingles", "bands"), "shingle-sets")
    clusters = candidate_clusters(sets.select("node", "bands"))
    members = sets.join(clusters, "node").select("digest", "text_id", "doc_id", "n_shingles", "component")
    links = confirmed_links(docs, members, size, percent)
    named = sets.select("digest", "least_id").join(
        components(links).withColumnRenamed("node", "digest"), "digest", "left").select(
        "digest", "least_id", F.coalesce("component", "digest").alias("component"))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = named.join(least, "component").select("digest", "component", "component_id")
    alone = F.when(F.col("digest").isNull(), F.col("doc_id"))
    return rows.drop("bands").join(found, "digest", "left").select(
        "doc_id", F.col("text_id").alias("text_hash"), "n_shingles", "component", F.coalesce("component_id", alone).alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document in ``documents``."""
    return near_duplicates(read_table(spark, folder, "documents")).drop("text_hash", "component")
