"""Fault injection: shares within tolerance, stable under repartitioning, copies are real copies."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import tables
from ticklake import trades
from ticklake.operators import perturb


@pytest.fixture(scope="module")
def silver(spark):
    return spark.read.parquet(f"{tables('sf0.01')}/silver_trades.parquet")


def _tol(p, n):
    return 4 * math.sqrt(p * (1 - p) / n) + 1 / n


def test_backdate_bands(spark, silver):
    n = silver.count()
    out = perturb.backdate(silver, 11).join(silver.select("trade_id", F.col("trade_timestamp").alias("o")), "trade_id")
    shift = (F.unix_micros("o") - F.unix_micros("trade_timestamp")) / 1e6
    b = out.select(shift.alias("s")).collect()
    shifts = [r.s for r in b]
    assert len(shifts) == n and all(s >= 0 for s in shifts)
    bands = {
        0.60: [s for s in shifts if s == 0],
        0.25: [s for s in shifts if 10 <= s <= 60 and s == int(s)],
        0.10: [s for s in shifts if 120 <= s <= 300 and s % 60 == 0],
        0.05: [s for s in shifts if 600 <= s <= 900 and s % 60 == 0],
    }
    assert sum(len(v) for v in bands.values()) == n
    for p, hits in bands.items():
        assert abs(len(hits) / n - p) <= _tol(p, n)


def test_same_seed_same_output_under_repartition(silver):
    a = perturb.skew_keys(silver, 3).select("trade_id", "trader_id")
    b = perturb.skew_keys(silver.repartition(5), 3).select("trade_id", "trader_id")
    assert sorted(a.collect()) == sorted(b.collect())


def test_skew_shares(silver):
    out = perturb.skew_keys(silver, 3)
    n = out.count()
    heavy = out.where(F.col("trader_id").isin([f"T{i:04d}" for i in range(1, 11)])).count()
    assert abs(heavy / n - 0.7) <= 4 * math.sqrt(0.21 / n) + 1 / n
    assert out.where(~F.col("trader_id").rlike("^T[0-9]{4}$")).count() == 0


@pytest.mark.parametrize("fn", [perturb.exact_duplicates, perturb.amended_duplicates])
def test_copies(silver, fn):
    n = silver.count()
    out = fn(silver, 5)
    rows = out.collect()
    assert sorted(r.position for r in rows) == list(range(1, n + 1))
    by_slot = {(r.partition, r.offset): r for r in silver.collect()}
    originals = {r.trade_id: r for r in silver.collect()}
    replaced = [r for r in rows if r.trade_id != by_slot[(r.partition, r.offset)].trade_id]
    assert abs(len(replaced) / n - 0.05) <= _tol(0.05, n)
    assert all(r.position > 1 for r in replaced)
    for r in replaced:
        src = originals[r.trade_id]
        assert src.kafka_timestamp < r.kafka_timestamp
        if fn is perturb.exact_duplicates:
            assert all(getattr(r, c) == getattr(src, c) for c in trades.CONTENT_COLUMNS)
        else:
            assert r.trade_timestamp == r.kafka_timestamp and 100 <= r.price <= 1000 and 1 <= r.quantity <= 1000


def test_corrupt_fields_records(silver):
    import json

    out = perturb.corrupt_fields(silver, 9).collect()
    n = len(out)
    none = [r for r in out if r.fault == "none"]
    assert abs(len(none) / n - 0.9) <= _tol(0.9, n)
    for r in out:
        rec = json.loads(r.record)
        kind, _, field = r.fault.partition(":")
        if kind == "absent":
            assert field not in rec
        elif kind == "null":
            assert rec[field] is None
        elif kind == "text":
            assert isinstance(rec[field], str)
        elif r.fault == "bad:symbol":
            assert rec["symbol"] == "INVALID_XYZ"
        elif r.fault == "bad:trade_timestamp":
            assert rec["trade_timestamp"] == "INVALID_TIMESTAMP"
        assert set(rec["metadata"]) == {"source", "version"}


def test_copies_in_the_chain_differ_in_their_faults(silver):
    faults = perturb.fault_chain(silver, 7).groupBy("trade_id").agg(F.collect_set("fault").alias("faults"))
    mixed = faults.where((F.size("faults") > 1) & F.array_contains("faults", "none")).count()
    assert mixed > 0
