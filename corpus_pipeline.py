"""A training corpus from raw documents, in five stages.

Each stage is a function of (spark, docs, folder) that works on all that the one
before it kept. ``run`` writes every stage's result to the shared folder that the
cluster names and reads it back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm import byte_bpe, decontaminate, near_dedup, private_data, quality
from ticklake.llm.tables import if_small, keep, read_table


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id and text are in ``chosen`` (doc_id, text_hash)."""
    chosen = if_small(keep(chosen.distinct(), "chosen").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")), 40)
    same: Column = docs["doc_id"].eqNullSafe(chosen["_id"]) & F.xxhash64(docs["text"]).eqNullSafe(chosen["_hash"])
    return docs.join(chosen, same, "left_semi")


def _spare(docs: DataFrame) -> str:
    """A column name that ``docs`` does not have."""
    return "_" + "_".join(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    model = quality.train_line_model(docs, read_table(spark, folder, "labels"))
    return _only(docs, quality.judge(docs, model).where("kept").select("doc_id", "text_hash"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the row with its smallest doc_id, then text hash.

    A row without a doc_id stands for a group only if all its rows have none.
    Texts without words are in no group; only their repeated rows go.
    """
    alone = F.when(F.col("component").isNull(), F.struct("doc_id", "text_hash"))
    least = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("least")
    found = near_dedup.near_duplicates(docs).groupBy("component", alone.alias("alone")).agg(least)
    rows = _only(docs, found.select("least.doc_id", "least.text_hash"))
    content = _spare(rows)
    return rows.withColumn(content, F.xxhash64("text")).dropDuplicates(["doc_id", content]).drop(content)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found = decontaminate.contamination(docs, read_table(spark, folder, "benchmark"))
    return _only(docs, found.where(F.size("hits") == 0).select("doc_id", "text_hash"))


def replace_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets, and their new lengths."""
    count = _spare(docs)
    done = private_data.replace_private_data(docs).toDF(*docs.columns, count).drop(count)
    return done.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else done


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, n_tokens, ids) of every document, after checking that the ids decode to its text."""
    found = byte_bpe.round_trip(docs)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", keep_uncontaminated),
    ("private data", replace_private),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
