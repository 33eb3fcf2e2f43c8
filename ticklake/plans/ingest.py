"""Batch jobs over topic messages: frame headers, decoding, offsets and key skew.

Rows of the message table equal on (topic, partition, offset) are one
message landed twice; every job counts distinct messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake import trades
from ticklake.functions.frames import body_length, header_schema_id, magic_byte
from ticklake.operators.dedup import drop_repeated_landings
from ticklake.operators.frames import decode_frames
from ticklake.operators.records import flatten_record
from ticklake.session import pin_utc, run_folder
from ticklake.sources.catalogue import SchemaCatalogue
from ticklake.sources.tables import materialize, read_table
from ticklake.sources.topic import offsets_since

READER_SCHEMA_ID = 1


def catalogue(spark: SparkSession, tables: str) -> SchemaCatalogue:
    return SchemaCatalogue.from_table(read_table(spark, tables, "trade_schemas"))


def _messages(spark: SparkSession, tables: str, *cols: str) -> DataFrame:
    pin_utc(spark)
    msgs = read_table(spark, tables, "trade_messages")
    keep = list(dict.fromkeys([*trades.MESSAGE_KEY, *cols]))
    return drop_repeated_landings(msgs.select(*keep))


def frame_header_check(spark: SparkSession, tables: str) -> DataFrame:
    """The 5-byte header of every message: magic byte, schema id, body length, registered or not.

    Headers are read on every landing first and repeated landings dropped
    afterwards, so the shuffle carries a few small columns, not the bytes.
    """
    pin_utc(spark)
    ids = catalogue(spark, tables).ids()
    msgs = read_table(spark, tables, "trade_messages")
    sid = header_schema_id(F.col("value"))
    headers = msgs.select(
        "topic",
        "partition",
        "offset",
        magic_byte(F.col("value")).alias("magic"),
        sid.alias("schema_id"),
        body_length(F.col("value")).cast("int").alias("body_bytes"),
        F.coalesce(sid.isin(ids), F.lit(False)).alias("known_schema"),
    )
    return drop_repeated_landings(headers)


def _decoded(spark: SparkSession, tables: str, *cols: str) -> DataFrame:
    cat = catalogue(spark, tables)
    msgs = _messages(spark, tables, "value", *cols)
    return decode_frames(msgs, cat, record_type=cat.union_type())


def frame_health_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct messages per UTC day, partition, schema id and frame outcome ('ok' when decodable).

    Each landing is checked where it is read; only the small outcome columns
    are shuffled to drop repeated landings (copies carry the same bytes).
    """
    pin_utc(spark)
    cat = catalogue(spark, tables)
    msgs = read_table(spark, tables, "trade_messages").select(*trades.MESSAGE_KEY, "timestamp", "value")
    decoded = decode_frames(msgs, cat, records=False)
    outcomes = decoded.select(
        *trades.MESSAGE_KEY,
        F.to_date("timestamp").alias("day"),
        header_schema_id(F.col("value")).alias("schema_id"),
        F.coalesce(F.col("frame_error"), F.lit("ok")).alias("outcome"),
    )
    return drop_repeated_landings(outcomes).groupBy("day", "partition", "schema_id", "outcome").agg(
        F.count(F.lit(1)).alias("messages")
    )


def bronze_frame_quarantine_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Messages whose frame cannot be decoded, with raw bytes and the first reason (batch form)."""
    decoded = _decoded(spark, tables, "timestamp")
    return decoded.where(F.col("frame_error").isNotNull()).select(
        "topic", "partition", "offset", F.col("timestamp").alias("kafka_timestamp"), "value",
        header_schema_id(F.col("value")).alias("schema_id"), F.col("frame_error").alias("reason"),
    )


def decode_by_schema_id(spark: SparkSession, tables: str) -> DataFrame:
    """Messages with a good header, decoded with their writer schema into the union of all versions."""
    ids = catalogue(spark, tables).ids()
    decoded = _decoded(spark, tables)
    good_header = (
        F.col("value").isNotNull()
        & (F.length("value") >= 5)
        & (magic_byte(F.col("value")) == 0)
        & header_schema_id(F.col("value")).isin(ids)
    )
    flat = flatten_record(decoded.where(good_header), "data", keep=["topic", "partition", "offset", "schema_id"])
    leaves = [c for c in flat.columns if c not in ("topic", "partition", "offset", "schema_id")]
    return flat.select("topic", "partition", "offset", "schema_id", *leaves)


def decode_fixed_schema(spark: SparkSession, tables: str, schema_id: int = READER_SCHEMA_ID) -> DataFrame:
    """Every message body read with one fixed schema, header skipped unchecked, trailing bytes ignored."""
    cat = catalogue(spark, tables)
    msgs = _messages(spark, tables, "value", "timestamp")
    decoded = decode_frames(msgs, cat, record_type=cat.record_type(schema_id), fixed_schema_id=schema_id)
    flat = flatten_record(
        decoded.withColumnRenamed("timestamp", "kafka_timestamp"), "data",
        keep=["topic", "partition", "offset", "kafka_timestamp"],
    )
    leaves = [c for c in flat.columns if c not in ("topic", "partition", "offset", "kafka_timestamp")]
    return flat.select("topic", "partition", "offset", "kafka_timestamp", *leaves)


def bronze_decode_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Good frames decoded into schema 1's fields, flat in wire order (batch form of bronze)."""
    cat = catalogue(spark, tables)
    msgs = _messages(spark, tables, "value", "timestamp")
    decoded = decode_frames(msgs, cat, record_type=cat.record_type(READER_SCHEMA_ID))
    good = decoded.where(F.col("frame_error").isNull()).select(
        "data", "topic", "partition", "offset", F.col("timestamp").alias("kafka_timestamp"),
        F.current_timestamp().alias("ingestion_time"),
    )
    return flatten_record(good, "data", order=trades.WIRE_LEAVES)


def source_offset_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic partition: offset range, distinct messages, landings and time range."""
    pin_utc(spark)
    msgs = read_table(spark, tables, "trade_messages")
    return msgs.groupBy("topic", "partition").agg(
        F.count_distinct("offset").alias("messages"),
        F.count(F.lit(1)).alias("landings"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def key_skew_report(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The message keys with the most distinct messages (ties at the cut kept), with their share.

    Counting is a pre-aggregated group-by. The cut is the k-th largest
    count, found with a distributed top-k; the rank of a kept key counts the
    kept keys above it, which are at most k distinct counts, so no step
    gathers all keys in one task.
    """
    counts = _messages(spark, tables, "key").groupBy("key").agg(F.count(F.lit(1)).alias("messages"))
    per_key = materialize(counts, run_folder(spark, "key-counts"))  # total, cut and ranks all come from these
    total = per_key.agg(F.sum("messages")).first()[0]
    top = per_key.orderBy(F.desc("messages")).limit(k).agg(F.min("messages").alias("cut")).first()
    if top is None or top.cut is None:
        return per_key.limit(0).select(
            F.col("key").cast("string"), F.col("messages").cast("long"), F.lit(0.0).alias("share"), F.lit(0).alias("rank")
        )
    kept = per_key.where(F.col("messages") >= top.cut)
    levels = kept.groupBy("messages").agg(F.count(F.lit(1)).alias("_keys"))
    above = Window.orderBy(F.desc("messages")).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.withColumn("rank", (F.coalesce(F.sum("_keys").over(above), F.lit(0)) + 1).cast("int"))
    ranked = kept.join(F.broadcast(levels.select("messages", "rank")), "messages")
    return ranked.select(
        F.col("key").cast("string").alias("key"),
        F.col("messages").cast("long"),
        (F.col("messages") / F.lit(total)).alias("share"),
        "rank",
    )


def schema_rollout_share(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC hour of message time, each writer schema's share of the decodable frames.

    Counts distinct messages whose frame decodes; follows a schema version
    rolling out across producers. Repeated landings are dropped on the small
    outcome columns, not on the message bytes.
    """
    pin_utc(spark)
    cat = catalogue(spark, tables)
    msgs = read_table(spark, tables, "trade_messages").select(*trades.MESSAGE_KEY, "timestamp", "value")
    decoded = decode_frames(msgs, cat, records=False)
    good = decoded.where(F.col("frame_error").isNull()).select(
        *trades.MESSAGE_KEY, F.date_trunc("hour", "timestamp").alias("hour"), "schema_id"
    )
    per_schema = drop_repeated_landings(good).groupBy("hour", "schema_id").agg(F.count(F.lit(1)).alias("messages"))
    hour_total = F.sum("messages").over(Window.partitionBy("hour"))
    return per_schema.select(
        "hour", "schema_id", F.col("messages").cast("long"), (F.col("messages") / hour_total).alias("share")
    )


def topic_replay_offsets(spark: SparkSession, tables: str, *, since: str = "2025-06-05 00:00:00") -> DataFrame:
    """From which offset each partition must be read again to replay everything since a time (UTC).

    ``sources.topic.replay_options`` turns the result into the options of a live source.
    """
    pin_utc(spark)
    return offsets_since(read_table(spark, tables, "trade_messages"), since)
