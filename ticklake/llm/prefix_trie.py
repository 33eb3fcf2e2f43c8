"""The prefix tree of conversations: which openings they share, and what sharing them saves.

Conversations are sorted by their turns, so those with a common opening stand
together, and the number of turns that two neighbours share is an edge between
them. Taking edges from the deepest to the shallowest, a union-find joins
neighbours into ever larger components; each merge is a node where the tree
branches. This runs in slices of the sorted order. Only nodes that reach over a
slice's border are incomplete; their parts are few, and are added up afterwards.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake.llm.tables import if_small, keep

#: Hex digits that stand for a turn in a conversation's path.
TURN = 32
#: Bytes of paths in one slice of the sorted order, and conversation ids in one run of a digest.
SLICE_BYTES, RUN_IDS = 16 << 20, 1 << 16
#: What a node without conversations that end there has as their digest.
NO_ENDS = hashlib.sha256().hexdigest()

#: A node has a key if it reaches over a border, and its parent's key if that one does.
_NODE = pa.schema([("key", pa.string()), ("parent_key", pa.string()), *((c, pa.int64()) for c in (
    "depth", "parent_conv_id", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")), ("ends_sha256", pa.string())])


def _paths(conversations: DataFrame) -> DataFrame:
    """(conv_id, path_id, path, words): a digest of each turn, in order, and how many words its text has."""
    role, text = (lambda t, name=name: F.coalesce(t[name], F.lit("")) for name in ("role", "text"))
    named = F.transform("turns", lambda t: F.md5(F.concat(F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t))))
    words = F.transform("turns", lambda t: F.regexp_count(text(t), F.lit(r"[^\x20\x09-\x0D]+")).cast("long"))
    found = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(F.array_join(named, ""), F.lit("")).alias("path"),
        F.coalesce(words, F.array().cast("array<long>")).alias("words"))
    return found.withColumn("path_id", F.md5("path"))


def _ends(paths: DataFrame) -> DataFrame:
    """(path_id, conv_id, n, ends_sha256): the conversations with exactly this path, in the order of their ids.

    A path may belong to a large share of all conversations. Its ids are sorted
    and joined in many tasks, and one task takes in only the joined runs.
    """
    def join_runs(batches):
        key, ids = None, []
        row = lambda: pa.RecordBatch.from_pydict({
            "path_id": [key], "first": pa.array(ids[:1], pa.int64()), "n": [len(ids)], "ids": pa.array([",".join(map(str, ids))])})
        for batch in batches:
            for path_id, conv_id in zip(batch["path_id"].to_pylist(), batch["conv_id"].to_pylist()):
                if ids and (path_id != key or len(ids) == RUN_IDS):
                    yield row()
                    ids = []
                key = path_id
                ids.append(conv_id)
        if ids:
            yield row()

    def digest(batches):
        key, first, n, sha = None, None, 0, None
        row = lambda: pa.RecordBatch.from_pydict(
            {"path_id": [key], "conv_id": pa.array([first], pa.int64()), "n": [n], "ends_sha256": [sha.hexdigest()]})
        for batch in batches:
            for run in batch.to_pylist():
                if run["path_id"] != key:
                    if sha:
                        yield row()
                    key, first, n, sha = run["path_id"], run["first"], 0, hashlib.sha256()
                sha.update((("," if n else "") + run["ids"]).encode())
                n += run["n"]
        if sha:
            yield row()

    spread = paths.select("path_id", "conv_id").repartitionByRange("path_id", "conv_id").sortWithinPartitions("path_id", "conv_id")
    runs = spread.mapInArrow(join_runs, "path_id string, first long, n long, ids string")
    return runs.repartition("path_id").sortWithinPartitions("path_id", "first").mapInArrow(
        digest, "path_id string, conv_id long, n long, ends_sha256 string")


def common_turns(a: str, b: str) -> int:
    """How many turns two paths share at their beginning."""
    depth, most = 0, min(len(a), len(b))
    while depth < most and a[depth:depth + TURN] == b[depth:depth + TURN]:
        depth += TURN
    return depth // TURN


@dataclass
class Node:
    """A place where the tree branches or a conversation ends, over a range of sorted paths."""

    depth: int
    first: int
    last: int
    least: int  # smallest conversation id
    children: list["Node"] = field(default_factory=list)


def merge_neighbours(edges: list[int], depths: list[int], conv_ids: list[int]) -> Node:
    """Join sorted paths along ``edges`` (turns shared with the path before), the deepest first, into one tree."""
    root = list(range(len(depths)))
    top = [Node(d, i, i, c) for i, (d, c) in enumerate(zip(depths, conv_ids))]

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i in sorted(range(1, len(depths)), key=lambda i: -edges[i]):
        a, b = find(i - 1), find(i)
        left, right, depth = top[a], top[b], edges[i]
        node = left if left.depth == depth else right if right.depth == depth else Node(depth, 0, 0, 0)
        for other in (left, right):
            if other is not node:
                node.children += other.children if other.depth == depth else [other]
        node.first, node.last, node.least = left.first, right.last, min(left.least, right.least)
        root[b], top[a] = a, node
    return top[find(0)]


def slice_nodes(paths: list[str], words: list[list[int]], conv_ids: list[int], counts: list[int], digests: list[str],
                before: int, after: int) -> list[tuple]:
    """All nodes over sorted, distinct paths, as rows of ``_NODE``.

    ``before`` and ``after`` are the turns shared with the paths beside the
    slice, -1 where there is none. A node that reaches over a border has only
    this slice's part of each sum.
    """
    n = len(paths)
    edges = [before, *(common_turns(a, b) for a, b in zip(paths, paths[1:])), after]  # edges[i] lies before path i
    totals = [list(accumulate(w, initial=0)) for w in words]
    # Running sums of conversations, leaves and saved words. A path adds the turns that the one before it lacks.
    convs = list(accumulate(counts, initial=0))
    leaves = list(accumulate((edges[i + 1] < len(words[i]) for i in range(n)), initial=0))
    saved = list(accumulate((counts[i] * t[-1] - t[-1] + t[max(0, edges[i])] for i, t in enumerate(totals)), initial=0))

    def name(node: Node, depth: int) -> str | None:
        over = node.first == 0 and depth <= before or node.last == n - 1 and depth <= after
        return hashlib.md5(paths[node.first][:depth * TURN].encode()).hexdigest() if over else None

    rows, open_nodes = [], [(merge_neighbours(edges, list(map(len, words)), conv_ids), None)]
    while open_nodes:
        node, above = open_nodes.pop()
        first, end = node.first, node.last + 1
        n_convs, total = convs[end] - convs[first], totals[first]
        for depth in range(above.depth + 1 if above else 0, node.depth + 1):
            parent = above if above and depth == above.depth + 1 else node
            begins = first > 0 or depth > before  # else its first path is in a slice before
            outside = total[max(0, depth - 1)]
            parent_key = name(parent, depth - 1) if depth else None
            rows.append((
                name(node, depth), parent_key, depth, parent.least if depth and parent_key is None else None, node.least, n_convs,
                # A child that begins in a slice before is counted there.
                (len(node.children) if depth == node.depth else 1) - (first == 0 and depth < before), leaves[end] - leaves[first],
                saved[end] - saved[first] - n_convs * outside + (outside - total[max(0, edges[first])] if begins else 0),
                digests[first] if begins and len(total) == depth + 1 else None))
        open_nodes += [(child, node) for child in node.children]
    return rows


def _borders(placed: DataFrame) -> DataFrame:
    """(slice, before, after): turns that the paths on both sides of each slice's borders share."""
    order = Window.orderBy("slice")  # one row for each slice
    ends = placed.groupBy("slice").agg(F.min("path").alias("first"), F.max("path").alias("last")).select(
        "slice", "first", "last", F.lag("last").over(order).alias("left"), F.lead("first").over(order).alias("right"))

    def run(batches):
        for batch in batches:
            rows = batch.to_pylist()
            both = [[-1 if a is None or b is None else common_turns(a, b) for a, b in pairs] for pairs in (
                [(r["left"], r["first"]) for r in rows], [(r["last"], r["right"]) for r in rows])]
            yield pa.RecordBatch.from_arrays([batch["slice"], *(pa.array(x, pa.int64()) for x in both)], ["slice", "before", "after"])

    return ends.mapInArrow(run, "slice int, before long, after long")


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row for each opening that conversations have, over (conv_id, turns array of structs with role and text).

    An opening is the first ``depth`` turns of some conversation; depth 0 is the
    root, that all share. ``conv_id`` is the smallest of the ``n_convs``
    conversations that begin so, and ``parent_conv_id`` that of the opening one
    turn shorter. ``n_leaves`` counts the longest openings below, itself
    included. ``saved_tokens`` is how many words need not be processed again if each
    opening below is processed once. ``ends_sha256`` digests the ids of the
    conversations that end here.

    A null role or text is empty, null turns are none, and rows without a conv_id
    are left out. Each row is a conversation of its own, repeated ones too. No conversations give no rows.
    """
    paths = keep(_paths(conversations), "paths")
    distinct = paths.join(keep(_ends(paths), "path-ends"), ["path_id", "conv_id"]).dropDuplicates(["path_id"])
    size = distinct.agg(F.sum(F.length("path"))).first()[0] or 0
    slices = max(int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // SLICE_BYTES + 1)
    placed = keep(distinct.drop("path_id").repartitionByRange(slices, "path").withColumn("slice", F.spark_partition_id()), "path-slices")

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by("path")
        columns = (table[c].to_pylist() for c in ("path", "words", "conv_id", "n", "ends_sha256"))
        rows = slice_nodes(*columns, table["before"][0].as_py(), table["after"][0].as_py())
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _NODE)], schema=_NODE)

    kind = ("key string, parent_key string, depth long, parent_conv_id long, conv_id long, n_convs long, n_children long, "
            "n_leaves long, saved_tokens long, ends_sha256 string")
    nodes = keep(placed.join(if_small(_borders(placed), 20), "slice").groupBy("slice").applyInArrow(merge, kind), "nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    over = keep(nodes.where("key is not null").groupBy("key").agg(
        F.min("parent_key").alias("parent_key"), F.min("depth").alias("depth"), F.min("parent_conv_id").alias("parent_conv_id"),
        F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256")), "nodes-over-borders")
    parents = if_small(over.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found")), 60)
    return nodes.where("key is null").unionByName(over).join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "found").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
