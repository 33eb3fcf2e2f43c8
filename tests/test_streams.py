"""Scripted micro-batches: dedup under a watermark, window emission, restarts."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from ticklake.operators.dedup import first_arrival_stream
from ticklake.session import run_folder
from ticklake.sources.sinks import append_to_table, await_all, changelog, latest_per_key

SCHEMA = "trade_id string, trade_timestamp timestamp, kafka_timestamp timestamp, partition int, offset bigint"


def _t(hhmmss: str) -> dt.datetime:
    return dt.datetime.fromisoformat("2024-01-01T" + (hhmmss if hhmmss.count(":") == 2 else hhmmss + ":00"))


def _land(spark, folder, batches):
    """One file per batch, written in order so a file stream replays them in order."""
    n = 0
    for batch in batches:
        rows = []
        for key, event in batch:
            n += 1
            rows.append((key, _t(event), dt.datetime(2024, 1, 1, 0, 0, 0) + dt.timedelta(seconds=n), 0, n))
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.02)


DEDUP_BATCHES = [
    [("a", "10:00"), ("b", "10:30")],
    [("c", "10:05")],
    [("d", "10:05"), ("eq", "10:20:00"), ("e", "10:20:01"), ("b", "10:31")],
    [("f", "12:00")],
    [("g", "12:01")],
    [("a", "12:02")],
]


@pytest.mark.parametrize("bounded,expected", [
    (False, ["a", "b", "c", "e", "f", "g"]),
    (True, ["a", "b", "c", "e", "f", "g", "a"]),
])
def test_dedup_under_watermark(spark, bounded, expected):
    root = run_folder(spark, "test-dedup")
    _land(spark, f"{root}/in", DEDUP_BATCHES)
    src = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
    await_all([append_to_table(first_arrival_stream(src, bounded=bounded), f"{root}/out", f"{root}/ck")])
    got = [r.trade_id for r in spark.read.parquet(f"{root}/out").orderBy("offset").collect()]
    assert got == expected


def test_first_arrival_wins_inside_a_batch(spark):
    root = run_folder(spark, "test-first")
    # Copies of one trade in a single batch, the earliest arrival last in the file.
    rows = [("x", _t("10:05"), dt.datetime(2024, 1, 1, 0, 0, s), 0, s) for s in (30, 20, 10)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{root}/in")
    src = spark.readStream.schema(SCHEMA).parquet(f"{root}/in")
    await_all([append_to_table(first_arrival_stream(src), f"{root}/out", f"{root}/ck")])
    assert [r.offset for r in spark.read.parquet(f"{root}/out").collect()] == [10]


WINDOW_BATCHES = [[("w", "10:00"), ("w", "10:30")], [("w", "10:01")], [("w", "10:02"), ("w", "10:16")],
                  [("w", "10:40")]]


def _window_counts(df):
    return (df.withWatermark("trade_timestamp", "10 minutes")
            .groupBy(F.window("trade_timestamp", "15 minutes").alias("window")).agg(F.count(F.lit(1)).alias("n")))


def test_window_append_emits_closed_windows_once(spark):
    root = run_folder(spark, "test-window")
    _land(spark, f"{root}/in", WINDOW_BATCHES)
    src = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
    await_all([append_to_table(_window_counts(src), f"{root}/out", f"{root}/ck")])
    got = {r.window.start.strftime("%H:%M"): r.n for r in spark.read.parquet(f"{root}/out").collect()}
    # 10:02 arrives after its window closed and is dropped; 10:16 is behind the
    # watermark but its window is open, so it counts. 10:30 never closes.
    assert got == {"10:00": 2, "10:15": 1}


def test_window_update_log_keeps_running_totals(spark):
    root = run_folder(spark, "test-window-update")
    _land(spark, f"{root}/in", WINDOW_BATCHES)
    src = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
    await_all([changelog(_window_counts(src), f"{root}/log", f"{root}/ck")])
    last = latest_per_key(spark.read.parquet(f"{root}/log"), ["window"])
    got = {r.window.start.strftime("%H:%M"): r.n for r in last.collect()}
    assert got == {"10:00": 2, "10:15": 1, "10:30": 2}


def test_restart_neither_loses_nor_repeats(spark):
    root = run_folder(spark, "test-restart")
    _land(spark, f"{root}/in", DEDUP_BATCHES)
    for limit in (2, None):
        src = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
        q = append_to_table(first_arrival_stream(src), f"{root}/out", f"{root}/ck")
        if limit is None:
            await_all([q])
        else:
            while q.isActive and (q.lastProgress is None or q.lastProgress["batchId"] + 1 < limit):
                time.sleep(0.05)
            q.stop()
    got = [r.trade_id for r in spark.read.parquet(f"{root}/out").orderBy("offset").collect()]
    assert got == ["a", "b", "c", "e", "f", "g"]


def test_landing_dedup_modes(spark):
    from conftest import tables
    from ticklake.sources.catalogue import SchemaCatalogue
    from ticklake.streaming.layers import bronze_records, bronze_rows

    path = tables("sf0.001")
    cat = SchemaCatalogue.from_table(spark.read.parquet(f"{path}/trade_schemas.parquet"))
    msgs = spark.read.parquet(f"{path}/trade_messages.parquet").dropDuplicates(["topic", "partition", "offset"])
    first = msgs.orderBy("timestamp").limit(40)
    root = run_folder(spark, "test-landing")
    first.coalesce(1).write.parquet(f"{root}/topic")
    time.sleep(0.02)
    first.coalesce(1).write.mode("append").parquet(f"{root}/topic")  # the same 40 messages land again
    good = first.where(F.col("value").isNotNull()).count()
    counts = {}
    for mode in ("global", "bounded", "off"):
        src = spark.readStream.schema(msgs.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/topic")
        rows = bronze_rows(bronze_records(src, cat, landing_dedup=mode))
        await_all([append_to_table(rows, f"{root}/{mode}", f"{root}/ck-{mode}")])
        counts[mode] = spark.read.parquet(f"{root}/{mode}").count()
    assert counts["global"] == counts["bounded"] <= good
    assert counts["off"] == 2 * counts["global"]


def test_late_drops_match_a_replay_count(spark):
    from conftest import tables
    from ticklake import trades
    from ticklake.operators.records import flatten_bronze, valid_trades
    from ticklake.streaming import jobs

    path = tables("sf0.001")
    report = {r.layer: r for r in jobs.stream_late_drop(spark, path, batch_rows=100).collect()}
    bronze = spark.read.parquet(f"{path}/bronze_trades.parquet")
    flat = flatten_bronze(bronze)
    order = [*trades.ARRIVAL_ORDER, "trade_id"]
    # Arrival positions over all bronze rows (the replay's batches), then the valid ones.
    positioned = sorted(flat.select(*order).collect(), key=lambda r: tuple(
        (x is None, x) for x in r))
    batch_of = {}
    for pos, r in enumerate(positioned):
        batch_of.setdefault(tuple(r), pos // 100)
    valid = valid_trades(flat).select(*order, "trade_timestamp").collect()
    by_batch = {}
    for r in valid:
        by_batch.setdefault(batch_of[tuple(r[:4])], []).append(r.trade_timestamp)
    late = 0
    for b in sorted(by_batch):
        # The late filter of batch b uses the watermark from two batches back.
        cut_source = [t for bb in by_batch if bb <= b - 2 for t in by_batch[bb]]
        cut = max(cut_source) - dt.timedelta(minutes=10) if cut_source else None
        if cut is not None:
            late += sum(1 for t in by_batch[b] if t <= cut)
    assert report["silver"].dropped_late == late
    assert report["silver"].input_rows == bronze.count()


def _rows(df):
    from collections import Counter

    return Counter(map(tuple, df.collect()))


def test_restarted_layers_end_like_running_ones(spark):
    from conftest import tables
    from ticklake.streaming import jobs

    restarted, running = (_rows(jobs.layered_restart(spark, tables("sf0.01"), restart=r)) for r in (True, False))
    assert restarted == running and restarted
    one_pass = _rows(jobs.medallion_end_to_end(spark, tables("sf0.01")))
    assert (restarted & one_pass).total() > 0.9 * one_pass.total()  # trades late at a part's end are missing


def test_silver_restart_ends_like_one_run(spark):
    from conftest import tables
    from ticklake.plans import refine
    from ticklake.streaming import jobs

    path = tables("sf0.01")
    got = [r.trade_id for r in jobs.silver_restart_exactly_once(spark, path).select("trade_id").collect()]
    want = {r.trade_id for r in refine.silver_batch(refine.bronze_flatten(spark, path)).select("trade_id").collect()}
    assert len(got) == len(set(got)) and set(got) <= want and len(got) > 0.95 * len(want)


def _state_partitions(table):
    """How many state partitions the query behind a run's table ``silver`` or ``bronze`` kept."""
    import re
    from pathlib import Path

    root, name = re.match(r"file:/*(/.*)/(\w+)/[^/]*$", table.inputFiles()[0]).groups()
    return len([p for p in Path(root, "_checkpoints", name, "state", "0").iterdir() if p.name.isdigit()])


def test_small_replays_keep_one_state_partition(spark):
    from conftest import tables
    from ticklake.streaming import jobs

    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert _state_partitions(jobs.stream_dedup_bounded(spark, tables("sf0.001"))) == 1
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert spark.conf.get("spark.sql.streaming.checkpointFileManagerClass", None) is None


def test_larger_restarts_are_dealt_over_more_tasks(spark, monkeypatch):
    from pathlib import Path

    from conftest import tables
    from ticklake import session
    from ticklake.sources.tables import stored_bytes
    from ticklake.streaming import jobs

    path = tables("sf0.001")
    monkeypatch.setattr(session, "PARTITION_BYTES", stored_bytes(spark, f"{path}/bronze_trades.parquet") // 11)
    silver = jobs.silver_restart_exactly_once(spark, path)
    assert _state_partitions(silver) >= 11
    root = Path(silver.inputFiles()[0].removeprefix("file:").replace("///", "/")).parent.parent
    assert len(list(root.glob("bronze_feed/landed/chunk=*"))) == 12  # six micro-batches of two files
    ids = [r.trade_id for r in silver.select("trade_id").collect()]
    assert ids and len(ids) == len(set(ids))
