"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from compare import diff, duck, duck_rows, spark_rows
from conftest import tables
from ticklake.plans import compaction, ingest, producer, refine, trading
from ticklake.plans.sql import available, load_sql
from ticklake.streaming import amendments, jobs

QUERIES = {
    "bronze_flatten": refine.bronze_flatten,
    "quality_rule_counts": refine.quality_rule_counts,
    "quality_summary": refine.quality_summary,
    "quarantine_hourly": refine.quarantine_hourly,
    "silver_quarantine": jobs.silver_quarantine,
    "silver_clean_trades": jobs.silver_clean_trades,
    "trader_metrics_from_bronze": refine.trader_metrics_from_bronze,
    "bronze_to_gold_stream": jobs.bronze_to_gold_stream,
    "dedup_discards": refine.dedup_discards,
    "amended_trade_report": refine.amended_trade_report,
    "trade_id_collisions": refine.trade_id_collisions,
    "gold_metrics_running": jobs.gold_metrics_running,
    "gold_trader_metrics": jobs.gold_trader_metrics,
    "null_trader_audit": jobs.null_trader_audit,
    "late_arrival_profile": refine.late_arrival_profile,
    "watermark_whatif": refine.watermark_whatif,
    "window_emit_latency": refine.window_emit_latency,
    "source_offset_ranges": ingest.source_offset_ranges,
    "key_skew_report": ingest.key_skew_report,
    "frame_header_check": ingest.frame_header_check,
    "contract_rejected": producer.contract_rejected,
    "contract_accepted": producer.contract_accepted,
    "message_keys": producer.message_keys,
    "reject_problem_daily": producer.reject_problem_daily,
    "trader_daily_flow": refine.trader_daily_flow,
    "trader_session_activity": trading.trader_session_activity,
    "trade_version_history": trading.trade_version_history,
    "trader_positions": trading.trader_positions,
    "quarantine_replay": trading.quarantine_replay,
    "gold_restatement": trading.gold_restatement,
    "amendment_merge": amendments.amendment_merge,
    "bronze_compaction": compaction.bronze_compaction,
    "best_execution": trading.best_execution,
    "symbol_quality": trading.symbol_quality,
    "symbol_price_bars": jobs.symbol_price_bars,
    "topic_replay_offsets": ingest.topic_replay_offsets,
}


def test_every_sql_has_a_query():
    assert set(available()) <= set(QUERIES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(set(available())))
def test_matches_reference_sql(spark, name, folder):
    path = tables(folder)
    got = spark_rows(QUERIES[name](spark, path))
    want = duck_rows(duck(path), load_sql(name))
    assert got == want, diff(got, want)
