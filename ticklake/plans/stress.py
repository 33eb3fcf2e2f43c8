"""Stress jobs: degrade a clean trade table, and push a degraded feed through every layer.

The degraders take a seed; the same seed and table give the same output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake import trades
from ticklake.functions.partitioner import key_partition_column
from ticklake.operators import perturb
from ticklake.operators.contract import check_drafts
from ticklake.operators.frames import encode_frames
from ticklake.operators.ordering import number_rows
from ticklake.session import pin_utc, run_folder
from ticklake.sources.catalogue import SchemaCatalogue
from ticklake.sources.sinks import await_all
from ticklake.sources.tables import materialize, read_table, stream_path
from ticklake.sources.topic import envelope, land_messages, read_topic_stream
from ticklake.streaming.layers import LayerPaths, start_bronze, start_gold, start_silver

DEFAULT_SEED = 20250602


def _silver(spark: SparkSession, tables: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, tables, "silver_trades")


def backdate_events(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Silver trades with event times moved back in the producer's lateness bands."""
    return perturb.backdate(_silver(spark, tables), seed)


def skew_keys(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Silver trades with traders reassigned so 70% of rows fall on 10 of 1,000 traders."""
    return perturb.skew_keys(_silver(spark, tables), seed)


def exact_duplicates(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Silver trades with about 5% of arrival slots replaced by exact copies of recent trades."""
    return perturb.exact_duplicates(_silver(spark, tables), seed)


def amended_duplicates(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Silver trades with about 5% of arrival slots replaced by amended copies of recent trades."""
    return perturb.amended_duplicates(_silver(spark, tables), seed)


def corrupt_fields(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Silver trades as JSON records carrying the producer's field faults."""
    return perturb.corrupt_fields(_silver(spark, tables), seed)


def fault_injection_chain(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Skew, backdating, exact and amended copies, then field faults: a producer-like dirty feed."""
    return perturb.fault_chain(_silver(spark, tables), seed)


# Field faults the writer schema refuses, and those that pass it but fail a silver rule.
REFUSED_FAULTS = ["absent:price", "absent:symbol", "null:price", "null:symbol", "text:price", "text:quantity"]
QUARANTINED_FAULTS = {
    "invalid_quantity_type": ["absent:quantity", "null:quantity"],
    "invalid_trade_timestamp": ["bad:trade_timestamp"],
}


def stress_roundtrip(spark: SparkSession, tables: str, seed: int = DEFAULT_SEED, partitions: int = 6) -> DataFrame:
    """Degrade silver, publish it, run bronze, silver and gold on it, and reconcile.

    The dirty feed is checked against writer schema 1 as producer drafts;
    conforming drafts are framed, keyed by trader and published to a topic of
    ``partitions`` partitions (arrival time kept as the message time); then
    the three layers stream it in one pass each. One row per check:
    expected (from what was injected) against observed, and whether they agree.
    """
    pin_utc(spark)
    paths = LayerPaths(run_folder(spark, "stress"))
    cat = SchemaCatalogue.from_table(read_table(spark, tables, "trade_schemas"))
    feed = materialize(perturb.fault_chain(_silver(spark, tables), seed), paths.table("feed"))
    drafts = feed.select(
        F.col("position").alias("draft_id"), F.col("kafka_timestamp").alias("drafted_at"),
        F.col("record").alias("payload"), "fault",
    )
    checked = materialize(check_drafts(drafts, cat.schemas[1]), paths.table("checked"))
    ok = checked.where(F.col("problem").isNull())
    framed = encode_frames(ok.select("draft_id", "drafted_at", "message_key", "record"), cat, 1)
    keyed = framed.withColumn("key", F.col("message_key").cast("binary"))
    keyed = keyed.withColumn("partition", key_partition_column(F.col("key"), partitions))
    numbered = number_rows(keyed, ["draft_id"], partition_by=["partition"], name="offset", start=0)
    messages = envelope(numbered, topic="trades", partition="partition", offset="offset", timestamp="drafted_at")
    land_messages(messages, paths.table("topic"))
    await_all(start_bronze(read_topic_stream(spark, paths.table("topic")), cat, paths))
    await_all(start_silver(stream_path(spark, paths.table("bronze")), paths))
    await_all([start_gold(stream_path(spark, paths.table("silver")), paths)])

    faults = {r.fault: r.n for r in feed.groupBy("fault").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(faults.values())
    refused = sum(faults.get(f, 0) for f in REFUSED_FAULTS)
    quarantine = spark.read.parquet(paths.table("quarantine"))
    reasons = {r.dlq_reason: r.n for r in quarantine.groupBy("dlq_reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    bad_ids = [f for fs in QUARANTINED_FAULTS.values() for f in fs] + REFUSED_FAULTS
    expected_silver = feed.where(~F.col("fault").isin(bad_ids)).select("trade_id").distinct().count()
    silver = spark.read.parquet(paths.table("silver"))
    max_us = silver.agg(F.max(F.unix_micros("trade_timestamp"))).first()[0]
    watermark_us = (max_us or 0) - 10 * 60 * 1_000_000
    closed = silver.where(
        F.unix_micros(F.window("trade_timestamp", trades.WINDOW).end) <= F.lit(watermark_us)
    ).count() if max_us is not None else 0
    gold_count = spark.read.parquet(paths.table("gold")).agg(F.sum("trade_count")).first()[0] or 0
    checks = [
        ("feed_rows", total, checked.count()),
        ("refused_by_contract", refused, checked.where(F.col("problem").isNotNull()).count()),
        ("published", total - refused, spark.read.parquet(paths.table("topic")).count()),
        ("bronze_rows", total - refused, spark.read.parquet(paths.table("bronze")).count()),
        ("frame_quarantine", 0, spark.read.parquet(paths.table("frame_quarantine")).count()),
    ]
    for reason, fs in QUARANTINED_FAULTS.items():
        checks.append((f"quarantine:{reason}", sum(faults.get(f, 0) for f in fs), reasons.get(reason, 0)))
    checks += [
        ("quarantine_total", sum(sum(faults.get(f, 0) for f in fs) for fs in QUARANTINED_FAULTS.values()), quarantine.count()),
        ("silver_rows", expected_silver, silver.count()),
        ("gold_trade_count_closed_windows", closed, int(gold_count)),
    ]
    rows = [(name, int(exp), int(obs), int(exp) == int(obs)) for name, exp, obs in checks]
    return spark.createDataFrame(rows, "check string, expected bigint, observed bigint, ok boolean")
