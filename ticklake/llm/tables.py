"""Intermediate tables, size-checked broadcasts and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.session import run_folder

#: A side of a join is sent to every executor only below this many bytes.
BROADCAST_BYTES = 16 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Cuts the lineage, so a lost executor costs no recomputation of what came before.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """``df`` marked for a broadcast join if its counted rows fit; else left to a shuffled join."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of the edges (a, b); a component's id is its smallest node.

    Every node points to the smallest of itself and its neighbours, and the
    graph is contracted along these pointers until no edge is left. Node ids
    should be hashes: in random order each pass removes a constant share of
    the nodes, so passes grow with the logarithm of the longest path.
    """
    edges = keep(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    passes = []
    while not edges.isEmpty():
        step = edges.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("node"), F.least("a", "b").alias("component"))
        step = keep(step, "components")
        passes.append(step)
        left = step.select(F.col("node").alias("a"), F.col("component").alias("x"))
        right = step.select(F.col("node").alias("b"), F.col("component").alias("y"))
        edges = edges.join(left, "a").join(right, "b").where("x != y").select(
            F.col("x").alias("a"), F.col("y").alias("b")).distinct()
        edges = keep(edges, "edges")
    if not passes:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = passes.pop()
    while passes:
        onward = found.select(F.col("node").alias("component"), F.col("component").alias("final"))
        found = passes.pop().join(onward, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component"))
    return found
