"""Near-duplicate vectors by product quantisation, confirmed by their exact cosine.

Every vector goes to the inverted list of its nearest centre, with a short code
for what is left of it: the nearest codeword in each of several subspaces. A query
probes the lists in which a similar vector may be, reads its distance to each
code from small tables, and compares only those near enough in full.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.tables import components, if_small, keep, read_table

#: The least cosine of two linked vectors.
SIMILAR = 0.95
#: Subspaces of a code, and codewords in each.
SUBSPACES, CODEWORDS = 8, 256
#: Vectors that centres and codewords are fitted on, and the most lists; all vectors are indexed.
SAMPLE_VECTORS, MOST_LISTS = 16_384, 1024
#: A vector at the least cosine differs from the query in some direction. Lists are probed whose border lies within
#: so many standard deviations of a random direction: one link in 700 at the least cosine is missed, far fewer above it.
PROBE_DEVIATIONS = 3.0
#: Vectors of a list, and queries to it, that are compared in one task.
BLOCK = 1024


def unit_rows(column: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """The vectors of a list column in length 1 and double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    rows = rows / np.abs(rows).max(1, initial=0, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _squared(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((rows * rows).sum(1)[:, None] - 2 * rows @ centres.T + (centres * centres).sum(1), 0)


def fit_centres(rows: np.ndarray, count: int, passes: int = 8) -> np.ndarray:
    """Up to ``count`` centres of ``rows`` by k-means, from rows spread over the sample."""
    centres = rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)].copy()
    for _ in range(passes):
        nearest = _squared(rows, centres).argmin(1)
        sums, counts = np.zeros_like(centres), np.bincount(nearest, minlength=len(centres))
        np.add.at(sums, nearest, rows)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


@dataclass
class Index:
    """Centres of the inverted lists, and the codewords of each subspace."""

    centres: np.ndarray
    codewords: list[np.ndarray]
    cuts: np.ndarray  # where subspaces begin and end

    @classmethod
    def fit(cls, rows: np.ndarray, lists: int) -> "Index":
        rows = rows.astype(np.float32)
        centres = fit_centres(rows, lists)
        rest = rows - centres[_squared(rows, centres).argmin(1)]
        cuts = np.linspace(0, rows.shape[1], min(SUBSPACES, rows.shape[1]) + 1).astype(int)
        return cls(centres, [fit_centres(rest[:, a:b], CODEWORDS) for a, b in zip(cuts, cuts[1:])], cuts)

    def encode(self, rows: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(list, code, error, lists to probe as a mask) of each row.

        A similar vector lies beyond the border of two lists only if that border,
        half-way between their centres, is within ``reach``. Each pair of lists is probed from the smaller one.
        """
        rows = rows.astype(np.float32)
        distances, between = _squared(rows, self.centres), np.sqrt(_squared(self.centres, self.centres))
        home = distances.argmin(1)
        beyond = distances - distances[np.arange(len(rows)), home][:, None]
        probes = (beyond <= 2 * reach * between[home]) & (np.arange(len(self.centres)) > home[:, None])
        probes[np.arange(len(rows)), home] = True
        rest = rows - self.centres[home]
        code = np.stack([_squared(rest[:, a:b], words).argmin(1) for a, b, words in self._parts()], 1).astype(np.uint8)
        error = np.sqrt(sum(((rest[:, a:b] - words[code[:, k]]) ** 2).sum(1) for k, (a, b, words) in enumerate(self._parts())))
        return home, code, error, probes

    def _parts(self) -> list[tuple[int, int, np.ndarray]]:
        return list(zip(self.cuts, self.cuts[1:], self.codewords))

    def near(self, queries: np.ndarray, at: int, code: np.ndarray, error: np.ndarray, radius: float) -> np.ndarray:
        """Which rows of list ``at`` may be within ``radius`` of each query: the distance to a code is off by its error at most."""
        rest, found = queries.astype(np.float32) - self.centres[at], []
        for first in range(0, len(rest), 128):
            total = np.zeros((min(128, len(rest) - first), len(code)), np.float32)
            for k, (a, b, words) in enumerate(self._parts()):
                total += _squared(rest[first:first + 128, a:b], words)[:, code[:, k]]
            found.append(np.sqrt(total) <= radius + error + 1e-3)
        return np.concatenate(found)


def _groups(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a link matrix, the number of the first row it is joined with, directly or through others."""
    none = len(near)
    rows, columns = np.arange(none), np.full(near.shape[1], none)
    while True:
        columns = np.where(near, rows[:, None], none).min(0, initial=none)
        least = np.minimum(rows, np.where(near, columns, none).min(1, initial=none))
        if (least == rows).all():
            return rows, columns
        rows = least


def fit_index(vectors: DataFrame, dims: int, lists: int | None = None) -> Index:
    """Fit centres and codewords on a sample of at most SAMPLE_VECTORS of (node, embedding)."""
    lists = lists or int(max(1, min(MOST_LISTS, vectors.count() ** 0.5)))
    sample = vectors.orderBy("node").limit(SAMPLE_VECTORS).select("embedding").toArrow()
    return Index.fit(unit_rows(sample["embedding"], dims), lists)


def similar_links(vectors: DataFrame, index: Index, dims: int, least: float) -> DataFrame:
    """(node, root, links) over distinct (node, copies, embedding).

    Each pair of a query and a list gives a row at most: ``links`` counts the similar rows,
    copies included, and joining every node with its ``root`` connects what the links connect.
    """
    reach = PROBE_DEVIATIONS * float(np.sqrt((1 - least * least) / dims))
    radius = float(np.sqrt(2 - 2 * least))

    def encode(batches):
        for batch in (b.slice(k, 1024) for b in batches for k in range(0, len(b), 1024)):
            home, code, error, probes = index.encode(unit_rows(batch["embedding"], dims), reach)
            cuts = np.concatenate([[0], np.cumsum(probes.sum(1))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("node", "copies", "embedding")), pa.array(home.astype(np.int32)), pa.array([c.tobytes() for c in code], pa.binary()),
                 pa.array(error.astype(np.float32)), pa.ListArray.from_arrays(cuts, np.nonzero(probes)[1].astype(np.int32))],
                ["node", "copies", "embedding", "list", "code", "error", "probes"])

    kind = dict(vectors.dtypes)["embedding"]
    coded = keep(vectors.select("node", "copies", "embedding").mapInArrow(
        encode, f"node long, copies long, embedding {kind}, list int, code binary, error float, probes array<int>"), "vector-codes")
    # Two rows of counts for each list at most.
    blocks = coded.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("of_rows")).join(
        coded.select(F.explode("probes").alias("list")).groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("of_queries")), "list")
    blocks = F.broadcast(blocks)
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    rows = coded.join(blocks, "list").select(
        "list", dealt("of_rows").alias("i"), spread("of_queries").alias("j"), F.lit(True).alias("stored"), F.lit(True).alias("own"),
        "node", "copies", "embedding", "code", "error")
    queries = coded.select("node", "copies", "embedding", F.col("list").alias("home"), F.explode("probes").alias("list")).join(blocks, "list").select(
        "list", spread("of_rows").alias("i"), dealt("of_queries").alias("j"), F.lit(False).alias("stored"), (F.col("home") == F.col("list")).alias("own"),
        "node", "copies", "embedding", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("float").alias("error"))

    def compare(table: pa.Table) -> pa.Table:
        stored = table["stored"].to_numpy()
        at, rows = table["list"][0].as_py(), unit_rows(table["embedding"], dims)
        node, copies, own = (table[c].to_numpy() for c in ("node", "copies", "own"))
        one, two = np.flatnonzero(~stored), np.flatnonzero(stored)
        found: list[np.ndarray] = [np.zeros((0, 3), np.int64)]
        if len(one) and len(two):
            code = np.frombuffer(b"".join(table["code"].take(pa.array(two)).to_pylist()), np.uint8).reshape(len(two), -1)
            near = index.near(rows[one], at, code, table["error"].to_numpy()[two], radius)
            near &= node[one][:, None] != node[two]
            one, two = one[near.any(1)], two[near.any(0)]
            near = near[near.any(1)][:, near.any(0)]
            near &= rows[one] @ rows[two].T >= least
            roots = _groups(near)
            # A query of the list's own rows meets each of them from both sides; others only as queries.
            links = near @ copies[two], (near & ~own[one][:, None]).T @ copies[one]
            for side, root, count in zip((one, two), roots, links):
                has = near.any(1 if side is one else 0)
                found.append(np.stack([node[side][has], node[one][root[has]], count[has]], 1))
        columns = np.concatenate(found).T
        return pa.table({c: pa.array(x) for c, x in zip(("node", "root", "links"), columns)})

    return rows.unionByName(queries).groupBy("list", "i", "j").applyInArrow(compare, "node long, root long, links long")


def near_vectors(vectors: DataFrame, least: float = SIMILAR, lists: int | None = None) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding, ...).

    Vectors are linked from a cosine of ``least`` on; a component is named by its
    smallest vec_id, and that vector is kept. Equal vectors are compared once and
    all linked. A vector that is null, zero or holds null or non-finite
    components, or has another length than most, is linked with nothing.
    """
    given = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    sizes = given.where(sound).groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    alone = F.col("vec_id").alias("component_id")
    if sizes is None:
        return given.select("vec_id", F.lit(0).cast("long").alias("n_links"), alone, F.lit(True).alias("kept"))
    dims = sizes["dims"]
    distinct = given.where(sound & (F.size("embedding") == dims)).groupBy("embedding").agg(
        F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
    # A number for each vector, hashed one to one.
    nodes = keep(distinct.withColumn("node", F.xxhash64(F.monotonically_increasing_id())), "distinct-vectors")
    found = keep(similar_links(nodes, fit_index(nodes, dims, lists), dims, least), "similar-vectors")
    joined = components(found.where("node != root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.join(joined, "node", "left").join(links, "node", "left").where("copies > 1 or component is not null").select(
        "embedding", "least_id", F.coalesce("component", "node").alias("component"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    smallest = named.groupBy("component").agg(F.min("least_id").alias("smallest"))
    named = if_small(keep(named.join(smallest, "component").select("embedding", "links", "smallest"), "linked-vectors"), 8 * dims + 32)
    return given.join(named, "embedding", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("smallest", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every vector in ``embeddings``, whatever its label."""
    return near_vectors(read_table(spark, folder, "embeddings"))
