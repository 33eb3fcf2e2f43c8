"""Named queries, their stored progress, table formats and previews."""

from __future__ import annotations

import pytest

from conftest import tables
from ticklake.plans import refine
from ticklake.streaming import jobs
from ticklake.streaming.progress import rows_by_query


@pytest.mark.parametrize("folder,fmt", [("sf0.01", "parquet"), ("odd", "orc")])
def test_report_matches_batch_counts(spark, folder, fmt):
    path = tables(folder)
    got = {r.query_name: (r.input_rows, r.written_rows) for r in jobs.stream_progress_report(spark, path, fmt=fmt).collect()}
    bronze = spark.read.parquet(f"{path}/bronze_trades.parquet").count()
    silver = refine.silver_batch(refine.bronze_flatten(spark, path)).count()
    assert got == {"silver_trades": (bronze, silver), "dlq_trades": (bronze, refine.silver_quarantine_batch(spark, path).count()),
                   "gold_trader_metrics": (silver, jobs.bronze_to_gold_stream(spark, path).count())}


def test_batches_reported_twice_count_once(spark):
    rows = [("a", "1", 0, 5, 4), ("a", "1", 0, 5, 4), ("a", "1", 1, 7, None), ("a", "1", 1, 0, 0), ("a", "2", 0, 1, 1), ("b", "3", 0, 2, None)]
    records = spark.createDataFrame(rows, "query_name string, query_id string, batch_id long, input_rows long, written_rows long")
    assert sorted(map(tuple, rows_by_query(records).collect())) == [("a", 13, 5), ("b", 2, 0)]
