"""Producer-side jobs: checking drafts against the writer schema, keying, framing, publishing.

Drafts are JSON trade records made by a producer before serialisation. The
Avro contract decides which can be written; those are keyed by trader,
framed and published, the rest go to a reject log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.partitioner import key_partition_column
from ticklake.operators.contract import check_drafts
from ticklake.functions.times import iso_text
from ticklake.operators.frames import encode_frames, record_struct
from ticklake.operators.ordering import number_rows
from ticklake.session import pin_utc, run_folder
from ticklake.sources.catalogue import SchemaCatalogue
from ticklake.sources.tables import materialize, read_table
from ticklake.sources.topic import envelope, header_value, land_messages

WRITER_SCHEMA_ID = 1
TOPIC = "trades"


def catalogue(spark: SparkSession, tables: str) -> SchemaCatalogue:
    return SchemaCatalogue.from_table(read_table(spark, tables, "trade_schemas"))


def checked_drafts(spark: SparkSession, tables: str, schema_id: int = WRITER_SCHEMA_ID) -> DataFrame:
    """Drafts with the writer schema's verdict, typed record and message key."""
    pin_utc(spark)
    cat = catalogue(spark, tables)
    return check_drafts(read_table(spark, tables, "trade_drafts"), cat.schemas[schema_id])


def contract_accepted(spark: SparkSession, tables: str) -> DataFrame:
    """Drafts the writer schema accepts, as typed trade records with defaults filled."""
    ok = checked_drafts(spark, tables).where(F.col("problem").isNull())
    return ok.select(
        "draft_id",
        *[F.col(f"record.{c}").alias(c) for c in
          ["trade_id", "symbol", "price", "trader_id", "quantity", "trade_timestamp", "ingestion_timestamp",
           "exchange", "side", "broker"]],
        F.col("record.metadata.source").alias("source"),
        F.col("record.metadata.version").alias("version"),
    )


def contract_rejected(spark: SparkSession, tables: str) -> DataFrame:
    """Drafts the writer schema refuses, with the first offending field and the problem."""
    bad = checked_drafts(spark, tables).where(F.col("problem").isNotNull())
    return bad.select("draft_id", F.col("problem_field").alias("field"), "problem", "payload")


def reject_problem_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Refused drafts per UTC day of drafting, offending field and problem."""
    bad = checked_drafts(spark, tables).where(F.col("problem").isNotNull())
    return bad.groupBy(F.to_date("drafted_at").alias("day"), F.col("problem_field").alias("field"), "problem").agg(
        F.count(F.lit(1)).alias("drafts")
    )


def message_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Each parsable draft's message key, taken from its trader field before defaults apply."""
    checked = checked_drafts(spark, tables)
    return checked.where(F.col("payload_is_object")).select(
        "draft_id", F.col("message_key").alias("key")
    )


def _framed(checked: DataFrame, cat: SchemaCatalogue) -> DataFrame:
    ok = checked.where(F.col("problem").isNull())
    framed = encode_frames(ok.select("draft_id", "drafted_at", "message_key", "record"), cat, WRITER_SCHEMA_ID)
    return framed.withColumn("key", F.col("message_key").cast("binary"))


def publish_keyed_partitions(spark: SparkSession, tables: str, partitions: int = 6) -> DataFrame:
    """Conforming drafts assigned to partitions by the default key partitioner, offsets per partition.

    Offsets number each partition's messages in draft order; the numbering is
    a distributed scan, so a hot partition is spread over several tasks.
    """
    ok = checked_drafts(spark, tables).where(F.col("problem").isNull())
    keyed = ok.select("draft_id", F.col("message_key").cast("binary").alias("key"))
    with_partition = keyed.withColumn("partition", key_partition_column(F.col("key"), partitions))
    numbered = number_rows(with_partition, ["draft_id"], partition_by=["partition"], name="offset", start=0)
    return numbered.select("draft_id", "key", "partition", "offset")


def trade_publish(spark: SparkSession, tables: str, *, folder: str | None = None) -> DataFrame:
    """Producer job: publish conforming drafts to the single-partition topic; log the rest.

    The drafts are checked once and written to ``folder``/checked; from
    there, framed messages (partition 0, offsets 0, 1, ... in draft order,
    draft id in a message header) are appended to ``folder``/topic and
    refused drafts to ``folder``/reject_log as JSON lines. Returns the
    published messages read back, with their draft id.
    """
    folder = folder or run_folder(spark, "publish")
    cat = catalogue(spark, tables)
    checked = materialize(checked_drafts(spark, tables), f"{folder}/checked")
    numbered = number_rows(_framed(checked, cat), ["draft_id"], name="offset", start=0)
    messages = envelope(numbered, topic=TOPIC, offset="offset", headers=[("draft_id", "draft_id")])
    land_messages(messages, f"{folder}/topic")
    reject_entries(checked).write.mode("append").json(f"{folder}/reject_log")
    landed = spark.read.parquet(f"{folder}/topic")
    return landed.select(
        header_value("headers", "draft_id").cast("long").alias("draft_id"), "key", "value", "topic", "partition", "offset"
    )


def reject_entries(checked: DataFrame) -> DataFrame:
    """Refused drafts as reject-log entries: error text, original record, time of refusal."""
    bad = checked.where(F.col("problem").isNotNull())
    message = F.when(F.col("problem") == "unparsable", F.lit("payload is not a JSON object")).otherwise(
        F.concat(F.lit("field "), F.col("problem_field"), F.lit(": "), F.col("problem"))
    )
    return bad.select(
        "draft_id",
        message.alias("error_message"),
        F.col("payload").alias("failed_record"),
        F.current_timestamp().alias("failed_at"),
    )


def write_reject_log(spark: SparkSession, tables: str, folder: str) -> None:
    """Append refused drafts to a reject log folder as JSON lines."""
    reject_entries(checked_drafts(spark, tables)).write.mode("append").json(folder)


def publish_reject_log(spark: SparkSession, tables: str, *, folder: str | None = None) -> DataFrame:
    """Write the reject log as JSON lines and read it back."""
    folder = folder or run_folder(spark, "reject-log")
    write_reject_log(spark, tables, folder)
    return spark.read.schema(
        "draft_id bigint, error_message string, failed_record string, failed_at timestamp"
    ).json(folder)


def encode_silver_frames(spark: SparkSession, tables: str) -> DataFrame:
    """Silver trades encoded as framed Avro messages of schema 1, keyed by trader."""
    pin_utc(spark)
    cat = catalogue(spark, tables)
    silver = read_table(spark, tables, "silver_trades")
    rec = record_struct(silver, cat, WRITER_SCHEMA_ID, {"trade_timestamp": iso_text(F.col("trade_timestamp"), always_fraction=False)})
    framed = encode_frames(silver.select("trade_id", "trader_id", rec.alias("record")), cat, WRITER_SCHEMA_ID)
    return framed.select("trade_id", F.col("trader_id").cast("binary").alias("key"), "value")
