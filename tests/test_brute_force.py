"""Jobs without reference SQL, checked against a batch recomputation or a round trip."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from conftest import tables
from ticklake import trades
from ticklake.operators.perturb import FAULT_GROUPS
from ticklake.plans import producer, refine, stress
from ticklake.streaming import jobs


def _rows(df, cols):
    def norm(v):
        return "NaN" if isinstance(v, float) and v != v else v

    return Counter(tuple(norm(v) for v in r) for r in df.select(*cols).collect())


def test_reject_log_holds_the_refused_drafts(spark):
    path = tables("odd")
    log = producer.publish_reject_log(spark, path)
    refused = producer.contract_rejected(spark, path)
    assert _rows(log, ["draft_id", "failed_record"]) == _rows(refused, ["draft_id", "payload"])
    assert log.where(F.col("error_message").isNull() | F.col("failed_at").isNull()).count() == 0


def test_bronze_restart_equals_one_run(spark):
    path = tables("odd")
    cols = [c for c in jobs.bronze_ingest(spark, path).columns if c != "ingestion_time"]
    once = jobs.bronze_ingest(spark, path)
    restarted = jobs.bronze_restart_exactly_once(spark, path)
    assert _rows(restarted, cols) == _rows(once, cols)


def test_reference_rounding_within_a_cent_of_exact(spark):
    path = tables("sf0.01")
    approx = {(r.window, r.trader_id): r for r in refine.gold_metrics_reference_rounding(spark, path).collect()}
    exact = {(r.window, r.trader_id): r for r in refine.gold_metrics_batch(spark, path).collect()}
    assert approx.keys() == exact.keys()
    for k, e in exact.items():
        a = approx[k]
        assert (a.total_quantity, a.trade_count) == (e.total_quantity, e.trade_count)
        assert abs(a.avg_price - e.avg_price) <= 0.01 + 1e-9
        assert abs(a.total_trade_value - e.total_trade_value) <= 0.01 + 1e-6


def test_fault_chain_keeps_one_row_per_slot(spark):
    path = tables("sf0.001")
    chain = stress.fault_injection_chain(spark, path).collect()
    n = spark.read.parquet(f"{path}/silver_trades.parquet").count()
    assert sorted(r.position for r in chain) == list(range(1, n + 1))
    known = {"none"} | {f for _, names in FAULT_GROUPS for f in names}
    assert {r.fault for r in chain} <= known
