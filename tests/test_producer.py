"""Producer jobs checked against brute force: frames decode back, keys partition as the client does."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow as pa

from conftest import tables
from ticklake.functions import avro
from ticklake.functions.partitioner import key_partition
from ticklake.plans import producer


def _reader(spark, path, schema_id=1):
    text = spark.read.parquet(f"{path}/trade_schemas.parquet").where(f"schema_id = {schema_id}").first().schema_json

    def read(frame):
        records, ok = avro.decode_records(avro.parse_schema(text), *avro.binary_parts(pa.array([bytes(frame[5:])])))
        assert ok.all()
        return records[0].as_py()

    return read


def _iso(ts: dt.datetime) -> str:
    ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts
    return ts.strftime("%Y-%m-%dT%H:%M:%S") + (f".{ts.microsecond:06d}" if ts.microsecond else "")


def test_encode_frames_decode_back(spark):
    path = tables("sf0.01")
    read = _reader(spark, path)
    silver = {r.trade_id: r for r in spark.read.parquet(f"{path}/silver_trades.parquet").collect()}
    frames = producer.encode_silver_frames(spark, path).collect()
    assert len(frames) == len(silver)
    for f in frames:
        assert f.value[:5] == b"\x00\x00\x00\x00\x01"
        rec = read(f.value)
        row = silver[f.trade_id]
        assert bytes(f.key) == row.trader_id.encode()
        assert rec["trade_timestamp"] == _iso(row.trade_timestamp)
        for c in ["trade_id", "symbol", "price", "trader_id", "quantity", "ingestion_timestamp", "exchange", "side", "broker"]:
            assert rec[c] == getattr(row, c), c
        assert rec["metadata"] == {"source": row.source, "version": row.version}


def test_keyed_partitions_follow_the_client_partitioner(spark):
    path = tables("sf0.01")
    rows = producer.publish_keyed_partitions(spark, path, partitions=6).collect()
    accepted = {r.draft_id for r in producer.contract_accepted(spark, path).collect()}
    assert {r.draft_id for r in rows} == accepted
    per_partition = defaultdict(list)
    for r in rows:
        assert r.partition == key_partition(bytes(r.key), 6)
        per_partition[r.partition].append((r.draft_id, r.offset))
    for items in per_partition.values():
        items.sort()
        assert [o for _, o in items] == list(range(len(items)))


def test_trade_publish(spark):
    path = tables("odd")
    read = _reader(spark, path)
    published = producer.trade_publish(spark, path).collect()
    accepted = {r.draft_id: r for r in producer.contract_accepted(spark, path).collect()}
    assert sorted(r.draft_id for r in published) == sorted(accepted)
    by_draft = sorted(published, key=lambda r: r.draft_id)
    assert [r.offset for r in by_draft] == list(range(len(by_draft)))
    for r in published:
        assert (r.topic, r.partition) == ("trades", 0)
        rec = read(r.value)
        a = accepted[r.draft_id]
        assert rec["trade_id"] == a.trade_id and rec["price"] == a.price and rec["quantity"] == a.quantity
        assert rec["trader_id"] == a.trader_id and rec["metadata"]["source"] == a.source
