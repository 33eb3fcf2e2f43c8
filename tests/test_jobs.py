"""Every job runs on the smallest tables and returns its documented columns."""

from __future__ import annotations

import pytest

from conftest import tables
from ticklake.plans import ingest, stress
from ticklake.streaming import jobs

FLAT = ("trade_id string, trader_id string, symbol string, price double, quantity int, trade_timestamp {ts}, "
        "ingestion_timestamp string, exchange string, side string, broker string, source string, version int, "
        "topic string, partition int, offset bigint, kafka_timestamp timestamp, ingestion_time timestamp")
SILVER = FLAT.format(ts="timestamp")
WIRE = ("trade_id string, symbol string, price double, trader_id string, quantity int, trade_timestamp string, "
        "ingestion_timestamp string, exchange string, side string, broker string, source string, version int")
GOLD = ("window struct<start:timestamp,end:timestamp>, trader_id string, total_quantity bigint, trade_count bigint, "
        "avg_price double, total_trade_value double")


def _names_and_types(ddl_schema):
    return [(f.name, f.dataType.simpleString()) for f in ddl_schema.fields]


def test_stress_roundtrip_reconciles(spark):
    rows = stress.stress_roundtrip(spark, tables("sf0.001")).collect()
    assert all(r.ok for r in rows), [r for r in rows if not r.ok]


def test_rate_limit_admits_at_most_100_per_batch(spark):
    rows = jobs.intake_rate_limit(spark, tables("sf0.001")).collect()
    assert rows and max(r.messages for r in rows) <= 100 and len(rows) >= 10


def test_schema_rollout_share_recounts(spark):
    from collections import Counter

    from pyspark.sql import functions as F

    path = tables("sf0.01")
    got = {(r.hour, r.schema_id): (r.messages, r.share) for r in ingest.schema_rollout_share(spark, path).collect()}
    stamps = spark.read.parquet(f"{path}/trade_messages.parquet").dropDuplicates(["topic", "partition", "offset"])
    decoded = ingest.decode_by_schema_id(spark, path).where(F.col("trade_id").isNotNull())
    rows = decoded.join(stamps.select("topic", "partition", "offset", "timestamp"), ["topic", "partition", "offset"])
    want = Counter((r.timestamp.replace(minute=0, second=0, microsecond=0), r.schema_id) for r in rows.collect())
    per_hour = Counter()
    for (hour, _), n in want.items():
        per_hour[hour] += n
    assert {k: v[0] for k, v in got.items()} == dict(want)
    for (hour, sid), (n, share) in got.items():
        assert abs(share - n / per_hour[hour]) < 1e-12
