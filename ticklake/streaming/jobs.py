"""Named streaming jobs over a folder of tables.

Each job streams its input table(s) through the layer queries into a fresh
run folder under the cluster's checkpoint root, waits for the run to finish
(``availableNow``: everything present at start is processed, then the
queries stop) and returns the resulting table read back in batch.
"""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake import trades
from ticklake.operators.dedup import BATCH_BYTES
from ticklake.operators.metrics import price_bars
from ticklake.operators.records import flatten_record, missing_trader
from ticklake.session import partitions_for, pin_utc, replay_job, run_folder
from ticklake.sources.catalogue import SchemaCatalogue
from ticklake.sources.replay import land_in_order
from ticklake.sources.sinks import append_to_table, await_all, latest_per_key
from ticklake.sources.tables import read_table, stored_bytes, stream_path, table_path
from ticklake.sources.topic import land_messages, read_topic_stream
from ticklake.streaming.layers import (
    LayerPaths,
    bronze_records,
    bronze_rows,
    bronze_to_gold_rows,
    start_bronze,
    start_gold,
    start_gold_preview,
    start_missing_trader_preview,
    start_silver,
)
from ticklake.streaming.progress import ROWS_READ, LateRowCounter, ProgressTable, counted, rows_by_query


def _setup(spark: SparkSession, label: str) -> LayerPaths:
    pin_utc(spark)
    return LayerPaths(run_folder(spark, label))


def _catalogue(spark: SparkSession, tables: str) -> SchemaCatalogue:
    return SchemaCatalogue.from_table(read_table(spark, tables, "trade_schemas"))


def _bronze_flat(spark: SparkSession, path: str) -> DataFrame:
    return flatten_record(spark.read.parquet(path), "data", order=trades.WIRE_LEAVES)


def run_bronze(spark: SparkSession, tables: str, paths: LayerPaths, *, max_files_per_trigger: int | None = None,
               topic_path: str | None = None) -> None:
    """Stream the message table (or a landed topic folder) into bronze and frame quarantine."""
    src = read_topic_stream(spark, topic_path or table_path(tables, "trade_messages"),
                            max_files_per_trigger=max_files_per_trigger)
    await_all(start_bronze(src, _catalogue(spark, tables), paths))


def bronze_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Topic messages streamed into bronze: checked frames decoded with their writer schema."""
    paths = _setup(spark, "bronze")
    run_bronze(spark, tables, paths)
    return _bronze_flat(spark, paths.table("bronze"))


def bronze_frame_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """The bronze job's side output: undecodable frames with raw bytes and one reason."""
    paths = _setup(spark, "bronze")
    run_bronze(spark, tables, paths)
    return spark.read.parquet(paths.table("frame_quarantine"))


def dedup_partitions(spark: SparkSession, path: str) -> int:
    """Tasks for deduplicating a whole stored table in one micro-batch."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), stored_bytes(spark, path) // BATCH_BYTES + 1)


def run_silver(spark: SparkSession, bronze_path: str, paths: LayerPaths, *, dedup: str = "exact",
               max_files_per_trigger: int | None = None) -> None:
    """Stream a bronze table into silver and quarantine."""
    bronze = stream_path(spark, bronze_path, max_files_per_trigger=max_files_per_trigger)
    await_all(start_silver(bronze, paths, dedup=dedup, partitions=dedup_partitions(spark, bronze_path)))


def silver_clean_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze streamed into silver: valid rows, parsed event time, first arrival per trade id."""
    paths = _setup(spark, "silver")
    run_silver(spark, table_path(tables, "bronze_trades"), paths)
    return spark.read.parquet(paths.table("silver"))


def silver_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """The silver job's dead-letter output: failing bronze rows with every failed rule."""
    paths = _setup(spark, "silver")
    run_silver(spark, table_path(tables, "bronze_trades"), paths)
    return spark.read.parquet(paths.table("quarantine"))


def gold_trader_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Silver streamed into gold: closed 15-minute trader windows, each appended once."""
    paths = _setup(spark, "gold")
    silver = stream_path(spark, table_path(tables, "silver_trades"))
    await_all([start_gold(silver, paths)])
    return spark.read.parquet(paths.table("gold"))


def symbol_price_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Silver streamed into 15-minute price bars per symbol, each appended once when its window closes."""
    paths = _setup(spark, "price-bars")
    silver = stream_path(spark, table_path(tables, "silver_trades"))
    bars = price_bars(silver.withWatermark("trade_timestamp", trades.WATERMARK_DELAY))
    await_all([append_to_table(bars, paths.table("bars"), paths.checkpoint("bars"), name="symbol_price_bars")])
    return spark.read.parquet(paths.table("bars"))


def gold_metrics_running(spark: SparkSession, tables: str) -> DataFrame:
    """Running trader window metrics (update mode); the last emitted row of each group."""
    paths = _setup(spark, "gold-running")
    silver = stream_path(spark, table_path(tables, "silver_trades"))
    await_all([start_gold_preview(silver, paths)])
    changes = spark.read.parquet(paths.table("gold_changes"))
    return latest_per_key(changes, ["window", "trader_id"])


def null_trader_audit(spark: SparkSession, tables: str,
                      sentinels: Sequence[str] = tuple(trades.MISSING_TRADER_SENTINELS)) -> DataFrame:
    """Silver rows whose trader is NULL or a sentinel text, streamed to an audit table."""
    paths = _setup(spark, "null-trader-audit")
    silver = stream_path(spark, table_path(tables, "silver_trades"))
    audit = missing_trader(silver, sentinels)
    await_all([append_to_table(audit, paths.table("audit"), paths.checkpoint("audit"))])
    return spark.read.parquet(paths.table("audit"))


def medallion_end_to_end(spark: SparkSession, tables: str) -> DataFrame:
    """Topic messages through bronze, silver (with quarantine) and gold, in layer order.

    Each layer is its own streaming query reading its upstream table in one
    pass; the result is gold's closed windows.
    """
    paths = _setup(spark, "medallion")
    run_bronze(spark, tables, paths)
    run_silver(spark, paths.table("bronze"), paths)
    await_all([start_gold(stream_path(spark, paths.table("silver")), paths)])
    return spark.read.parquet(paths.table("gold"))


def bronze_to_gold_stream(spark: SparkSession, tables: str) -> DataFrame:
    """One streaming query from the bronze table to closed trader windows."""
    paths = _setup(spark, "bronze-to-gold")
    path = table_path(tables, "bronze_trades")
    rows = bronze_to_gold_rows(stream_path(spark, path), partitions=dedup_partitions(spark, path))
    q = append_to_table(rows, paths.table("gold"), paths.checkpoint("gold"))
    await_all([q])
    return spark.read.parquet(paths.table("gold"))


def stream_progress_report(spark: SparkSession, tables: str, *, fmt: str = "parquet") -> DataFrame:
    """Rows that silver, its quarantine and gold read and wrote, from their stored progress records.

    All tables are kept in format ``fmt``. Two more queries let the run be followed by eye:
    the trader metrics as they change, and silver rows without a trader.
    """
    pin_utc(spark)
    paths = LayerPaths(run_folder(spark, "progress"), fmt=fmt)
    progress = ProgressTable(spark, paths.table("progress"), fmt=fmt)
    spark.streams.addListener(progress)
    try:
        path = table_path(tables, "bronze_trades")
        upstream = start_silver(counted(stream_path(spark, path), ROWS_READ), paths, partitions=dedup_partitions(spark, path))
        await_all(upstream)
        silver = paths.stream(spark, "silver")
        gold = start_gold(counted(silver, ROWS_READ), paths)
        await_all([gold, start_gold_preview(silver, paths), start_missing_trader_preview(silver, paths)])
        progress.wait_for([*upstream, gold])
    finally:
        spark.streams.removeListener(progress)
    names = spark.createDataFrame([(q.name,) for q in [*upstream, gold]], "query_name string")
    found = names.join(rows_by_query(paths.read(spark, "progress")), "query_name", "left")
    return found.select("query_name", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("input_rows", "written_rows")))


# ---------------------------------------------------------------- restarts and replays


def _stop_after(query: StreamingQuery, batches: int, timeout_s: float = 600.0) -> None:
    """Let a query finish ``batches`` micro-batches, then stop it (possibly mid-batch)."""
    deadline = time.monotonic() + timeout_s
    while query.isActive and time.monotonic() < deadline:
        progress = query.lastProgress
        if progress is not None and progress.get("batchId", -1) + 1 >= batches:
            break
        time.sleep(0.05)
    query.stop()


@replay_job("trade_messages")
def bronze_restart_exactly_once(spark: SparkSession, tables: str, *, files: int = 8, stop_after: Sequence[int] = (1, 2)) -> DataFrame:
    """Bronze stopped after some micro-batches and resumed from its checkpoint, until all is read.

    The messages are landed as ``files`` parts read one per micro-batch, each in
    as many files as its size needs; the bronze table must end with each good message once.
    """
    paths = _setup(spark, "bronze-restart")
    cat = _catalogue(spark, tables)
    topic = paths.table("topic")
    part_files = -(-partitions_for(spark, table_path(tables, "trade_messages")) // files)
    land_messages(read_table(spark, tables, "trade_messages").repartition(files * part_files), topic)
    for n in stop_after:
        src = read_topic_stream(spark, topic, max_files_per_trigger=part_files)
        queries = start_bronze(src, cat, paths)
        for q in queries:
            _stop_after(q, n)
    src = read_topic_stream(spark, topic, max_files_per_trigger=part_files)
    await_all(start_bronze(src, cat, paths))
    return _bronze_flat(spark, paths.table("bronze"))


@replay_job("bronze_trades")
def silver_restart_exactly_once(spark: SparkSession, tables: str, *, chunks: int = 6, stop_after: int = 2) -> DataFrame:
    """Silver stopped mid-stream and resumed from its checkpoint (dedup state and watermark kept).

    Bronze is replayed in arrival order in ``chunks`` micro-batches, each landed
    in as many files as its size needs; no trade id may come out twice and none may be lost.
    """
    paths = _setup(spark, "silver-restart")
    chunk_files = -(-partitions_for(spark, table_path(tables, "bronze_trades")) // chunks)
    landed = land_in_order(read_table(spark, tables, "bronze_trades"), paths.table("bronze_feed"),
                           trades.ARRIVAL_ORDER, chunks=chunks * chunk_files)
    first = start_silver(stream_path(spark, landed, max_files_per_trigger=chunk_files), paths)
    for q in first:
        _stop_after(q, stop_after)
    await_all(start_silver(stream_path(spark, landed, max_files_per_trigger=chunk_files), paths))
    return spark.read.parquet(paths.table("silver"))


def _topic_parts(messages: DataFrame, parts: int) -> list[DataFrame]:
    """The messages in ``parts`` stretches of about equal size, by broker time."""
    at = F.unix_micros("timestamp")
    cuts = messages.select(at.alias("at")).approxQuantile("at", [k / parts for k in range(1, parts)], 0.01)
    bounds = [None, *sorted(set(cuts)), None]
    return [messages.where((at > low if low is not None else F.lit(True)) & (at <= high if high is not None else F.lit(True)))
            for low, high in zip(bounds, bounds[1:])]


@replay_job("trade_messages")
def layered_restart(spark: SparkSession, tables: str, *, parts: int = 3, restart: bool = True) -> DataFrame:
    """Bronze, silver and gold stopped and resumed from their checkpoints each time a part of the topic has arrived.

    With ``restart=False`` all queries stay up instead. Both ways every layer
    sees the same batches, so their tables end alike: nothing is lost or repeated,
    and the same trades are late. Returns the gold table.
    """
    paths = _setup(spark, "layered-restart")
    cat, topic = _catalogue(spark, tables), paths.table("topic")
    trigger = None if restart else {"processingTime": "0 seconds"}
    layers = [lambda: start_bronze(read_topic_stream(spark, topic), cat, paths, trigger=trigger),
              lambda: start_silver(paths.stream(spark, "bronze"), paths, trigger=trigger),
              lambda: [start_gold(paths.stream(spark, "silver"), paths, trigger=trigger)]]
    running: list[list[StreamingQuery]] = []
    try:
        for part in _topic_parts(read_table(spark, tables, "trade_messages"), parts):
            land_messages(part, topic)
            for k, start in enumerate(layers):
                if restart:
                    await_all(start())
                    continue
                if len(running) <= k:
                    running.append(start())
                for query in running[k]:
                    query.processAllAvailable()
    finally:
        for query in sum(running, []):
            query.stop()
    return paths.read(spark, "gold")


# Messages per micro-batch when a table is replayed as a stream: the bounded
# intake the bronze layer admits per trigger.
REPLAY_BATCH = 100


@replay_job("bronze_trades", "silver_trades", many_batches=True)
def stream_late_drop(spark: SparkSession, tables: str, *, batch_rows: int = REPLAY_BATCH) -> DataFrame:
    """Late rows dropped by the watermark when bronze and silver are replayed in arrival order.

    Each feed is replayed ``batch_rows`` rows per micro-batch. Silver drops
    valid trades at or behind its watermark; gold drops rows of windows
    already closed. One row per layer: rows in, rows out and rows dropped as
    late (from the stateful operators' metrics).
    """
    paths = _setup(spark, "late-drop")
    # The two feeds are independent: land them from two threads at once.
    with ThreadPoolExecutor(max_workers=2) as pool:
        landing = [
            pool.submit(land_in_order, read_table(spark, tables, name), paths.table(f"{name}_feed"),
                        trades.ARRIVAL_ORDER, rows_per_chunk=batch_rows)
            for name in ("bronze_trades", "silver_trades")
        ]
        bronze_feed, silver_feed = (f.result() for f in landing)
    # The two replays read different feeds, so they run side by side.
    counter = LateRowCounter()
    spark.streams.addListener(counter)
    try:
        silver_q = start_silver(stream_path(spark, bronze_feed, max_files_per_trigger=1), paths, with_quarantine=False)
        gold_q = [start_gold(stream_path(spark, silver_feed, max_files_per_trigger=1), paths)]
        await_all(silver_q + gold_q)
        counter.wait_for(silver_q + gold_q)
    finally:
        spark.streams.removeListener(counter)
    rows = [
        ("silver", spark.read.parquet(bronze_feed).count(), spark.read.parquet(paths.table("silver")).count(),
         counter.dropped.get(str(silver_q[0].id), 0)),
        ("gold", spark.read.parquet(silver_feed).count(), spark.read.parquet(paths.table("gold")).count(),
         counter.dropped.get(str(gold_q[0].id), 0)),
    ]
    return spark.createDataFrame(rows, "layer string, input_rows bigint, output_rows bigint, dropped_late bigint")


@replay_job("bronze_trades", many_batches=True)
def stream_dedup_bounded(spark: SparkSession, tables: str, *, batch_rows: int = REPLAY_BATCH) -> DataFrame:
    """Silver with trade-id dedup bounded by the watermark, over an arrival-ordered replay of bronze.

    State stays bounded; an id can come out again after its state expired.
    """
    paths = _setup(spark, "dedup-bounded")
    feed = land_in_order(read_table(spark, tables, "bronze_trades"), paths.table("bronze_feed"),
                         trades.ARRIVAL_ORDER, rows_per_chunk=batch_rows)
    await_all(start_silver(stream_path(spark, feed, max_files_per_trigger=1), paths, dedup="bounded",
                           with_quarantine=False))
    return spark.read.parquet(paths.table("silver"))


@replay_job("trade_messages", many_batches=True)
def intake_rate_limit(spark: SparkSession, tables: str, *, max_messages: int = 100) -> DataFrame:
    """Bronze fed at most ``max_messages`` topic messages per micro-batch.

    The topic is landed in files of at most that many messages and read one
    file per trigger. Returns one row per micro-batch of bronze (rows share
    the batch's ingestion time): its good messages and offset range.
    """
    paths = _setup(spark, "rate-limit")
    topic = paths.table("topic")
    land_messages(read_table(spark, tables, "trade_messages"), topic, records_per_file=max_messages)
    src = read_topic_stream(spark, topic, max_files_per_trigger=1)
    good = bronze_rows(bronze_records(src, _catalogue(spark, tables)))
    await_all([append_to_table(good, paths.table("bronze"), paths.checkpoint("bronze"))])
    bronze = spark.read.parquet(paths.table("bronze"))
    return bronze.groupBy("ingestion_time").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
