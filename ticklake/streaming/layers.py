"""The three layers as streaming queries joined by tables.

* bronze: topic envelopes -> checked, decoded records (plus frame quarantine)
* silver: bronze -> valid, first-arrival trades (plus rule quarantine)
* gold: silver -> closed 15-minute trader windows

Each function builds its plan from the operators and starts checkpointed
queries; a layer with two outputs runs one query per output so each sink
keeps its own exactly-once log. Validation runs before the watermark and the
dedup, so an invalid row can neither advance the watermark nor claim an id.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake import trades
from ticklake.functions.frames import header_schema_id
from ticklake.operators.dedup import drop_repeated_landings, first_arrival_stream
from ticklake.operators.frames import decode_frames
from ticklake.operators.metrics import trader_window_metrics
from ticklake.operators.records import flatten_bronze, missing_trader, quarantined_trades, valid_trades
from ticklake.sources.catalogue import SchemaCatalogue
from ticklake.sources.sinks import append_to_table, changelog
from ticklake.sources.tables import stream_path
from ticklake.streaming.progress import ROWS_WRITTEN, counted


@dataclass(frozen=True)
class LayerPaths:
    """Where a pipeline keeps its tables and checkpoints (one folder per query), and in which format.

    Queries run under fixed names after ``prefix``; give each of several pipelines in one session its own.
    """

    root: str
    fmt: str = "parquet"
    prefix: str = ""

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.format(self.fmt).load(self.table(name))

    def stream(self, spark: SparkSession, name: str) -> DataFrame:
        return stream_path(spark, self.table(name), fmt=self.fmt)

    def append(self, df: DataFrame, name: str, query: str, trigger: dict[str, Any] | None) -> StreamingQuery:
        """Append a stream to table ``name`` in a query called ``query``, with the rows it writes counted in its progress."""
        return append_to_table(counted(df, ROWS_WRITTEN), self.table(name), self.checkpoint(name), name=self.prefix + query, trigger=trigger, fmt=self.fmt)


def bronze_records(messages: DataFrame, catalogue: SchemaCatalogue, *, reader_schema_id: int = 1,
                   landing_dedup: str = "global", landing_delay: str = "1 hour", records: bool = True,
                   all_versions: bool = False) -> DataFrame:
    """Envelopes -> decoded rows with ``frame_error``; the reader layout is one schema's fields, or those of ``all_versions``.

    ``landing_dedup`` drops repeated landings of a message (same topic,
    partition, offset), which file-based topics can produce:

    * ``"global"``: every message key is remembered (exact; state grows with the topic);
    * ``"bounded"``: keys are forgotten once the broker-time watermark passes
      them by ``landing_delay`` (repeated landings carry the same broker time);
    * ``"off"``: no dedup, for sources that never re-deliver an offset (Kafka).
    """
    env = messages.select("topic", "partition", "offset", "timestamp", "value")
    env = drop_landings(env, landing_dedup, time_col="timestamp", delay=landing_delay)
    layout = catalogue.union_type() if all_versions else catalogue.record_type(reader_schema_id)
    return decode_frames(env, catalogue, record_type=layout, records=records)


def drop_landings(df: DataFrame, mode: str, *, time_col: str, delay: str = "1 hour") -> DataFrame:
    """Drop repeated landings of a message in a stream; ``mode`` as in ``bronze_records``."""
    if mode == "global":
        return drop_repeated_landings(df)
    if mode == "bounded":
        return df.withWatermark(time_col, delay).dropDuplicatesWithinWatermark(trades.MESSAGE_KEY)
    if mode == "off":
        return df
    raise ValueError(f"landing_dedup must be 'global', 'bounded' or 'off', not {mode!r}")


def bronze_rows(decoded: DataFrame) -> DataFrame:
    """Good frames in the bronze layout: record struct ``data`` plus lineage."""
    return decoded.where(F.col("frame_error").isNull()).select(
        "data",
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("kafka_timestamp"),
        F.current_timestamp().alias("ingestion_time"),
    )


def frame_quarantine_rows(decoded: DataFrame) -> DataFrame:
    """Bad frames with their raw bytes, header schema id and first reason."""
    return decoded.where(F.col("frame_error").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("kafka_timestamp"),
        "value",
        header_schema_id(F.col("value")).alias("schema_id"),
        F.col("frame_error").alias("reason"),
    )


def start_bronze(messages: DataFrame, catalogue: SchemaCatalogue, paths: LayerPaths, *,
                 trigger: dict[str, Any] | None = None, landing_dedup: str = "global", all_versions: bool = False) -> list[StreamingQuery]:
    """Bronze and frame-quarantine queries over one topic stream.

    With ``all_versions`` bronze has the fields of every schema in the catalogue, so it
    gains columns when a query is resumed with a newer schema.

    Repeated landings carry the same bytes, so a bad frame's copies are all
    bad: the quarantine query checks every landing where it is read and
    drops repeats among the bad frames only, which keeps the message bytes
    out of its shuffle and only bad keys in its state.
    """
    good = bronze_rows(bronze_records(messages, catalogue, landing_dedup=landing_dedup, all_versions=all_versions))
    bad = frame_quarantine_rows(bronze_records(messages, catalogue, landing_dedup="off", records=False))
    bad = drop_landings(bad, landing_dedup, time_col="kafka_timestamp")
    return [
        paths.append(good, "bronze", "bronze_trades", trigger),
        paths.append(bad, "frame_quarantine", "bad_frames", trigger),
    ]


def silver_rows(bronze: DataFrame, *, delay: str = trades.WATERMARK_DELAY, dedup: str = "exact", partitions: int | None = None) -> DataFrame:
    """Bronze stream -> valid first arrivals, event time parsed, under one watermark.

    The earliest arrival inside a micro-batch wins. ``dedup="exact"``
    remembers every trade id for the life of the query; ``"bounded"``
    forgets ids once the watermark passes them, which bounds state.
    """
    if dedup not in ("exact", "bounded"):
        raise ValueError(f"dedup must be 'exact' or 'bounded', not {dedup!r}")
    valid = valid_trades(flatten_bronze(bronze))
    return first_arrival_stream(
        valid, "trade_id", trades.ARRIVAL_ORDER, event_time="trade_timestamp", delay=delay, bounded=dedup == "bounded",
        partitions=partitions
    )


def start_silver(bronze: DataFrame, paths: LayerPaths, *, trigger: dict[str, Any] | None = None,
                 delay: str = trades.WATERMARK_DELAY, dedup: str = "exact",
                 with_quarantine: bool = True, partitions: int | None = None) -> list[StreamingQuery]:
    """Silver and quarantine queries over one bronze stream (one source, two sinks).

    ``partitions`` deals each micro-batch's dedup over so many tasks; size it for the largest batch.

    ``with_quarantine=False`` starts the silver query alone, for replays that
    only study dedup and lateness.
    """
    clean = silver_rows(bronze, delay=delay, dedup=dedup, partitions=partitions)
    queries = [paths.append(clean, "silver", "silver_trades", trigger)]
    if with_quarantine:
        rejected = quarantined_trades(flatten_bronze(bronze))
        queries.append(paths.append(rejected, "quarantine", "dlq_trades", trigger))
    return queries


def gold_rows(silver: DataFrame, *, delay: str = trades.WATERMARK_DELAY) -> DataFrame:
    """Silver stream -> per-trader 15-minute window metrics under a watermark."""
    return trader_window_metrics(silver.withWatermark("trade_timestamp", delay))


def start_gold(silver: DataFrame, paths: LayerPaths, *, trigger: dict[str, Any] | None = None,
               delay: str = trades.WATERMARK_DELAY) -> StreamingQuery:
    """Gold query: each window appended once, when the watermark closes it."""
    return paths.append(gold_rows(silver, delay=delay), "gold", "gold_trader_metrics", trigger)


def start_gold_preview(silver: DataFrame, paths: LayerPaths, *, trigger: dict[str, Any] | None = None,
                       delay: str = trades.WATERMARK_DELAY) -> StreamingQuery:
    """Running gold: every changed group re-emitted each micro-batch (update mode) to a change log and a readable preview."""
    return changelog(gold_rows(silver, delay=delay), paths.table("gold_changes"), paths.checkpoint("gold_changes"),
                     output_mode="update", preview=paths.table("gold_preview"), name=paths.prefix + "gold_preview", trigger=trigger)


def start_missing_trader_preview(silver: DataFrame, paths: LayerPaths, *, trigger: dict[str, Any] | None = None,
                                 sentinels: Sequence[str] = ()) -> StreamingQuery:
    """Silver rows whose trader is NULL (or one of ``sentinels``), as JSON lines to be followed by eye."""
    return append_to_table(missing_trader(silver, sentinels), paths.table("missing_trader_preview"), paths.checkpoint("missing_trader_preview"),
                           name=paths.prefix + "missing_trader_preview", trigger=trigger, fmt="json")


def bronze_to_gold_rows(bronze: DataFrame, *, delay: str = trades.WATERMARK_DELAY, partitions: int | None = None) -> DataFrame:
    """One query from bronze to gold: validate, one watermark, first arrivals, window metrics.

    Only the columns the metrics and the first-arrival choice need travel
    through the dedup step.
    """
    needed = ["trade_id", "trader_id", "price", "quantity", "trade_timestamp", *trades.ARRIVAL_ORDER]
    valid = valid_trades(flatten_bronze(bronze)).select(*needed)
    kept = first_arrival_stream(valid, "trade_id", trades.ARRIVAL_ORDER, event_time="trade_timestamp", delay=delay, partitions=partitions)
    return trader_window_metrics(kept)
