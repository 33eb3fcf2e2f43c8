"""Compacted bronze holds the same rows, rewrites only days with new ones, and leaves a silver stream undisturbed."""

from __future__ import annotations

from compare import spark_rows
from conftest import tables
from ticklake.plans.compaction import compact_days, files_by_day
from ticklake.session import run_folder
from ticklake.sources.parts import PartTable
from ticklake.streaming.jobs import run_silver
from ticklake.streaming.layers import LayerPaths


def test_only_days_with_new_rows_are_rewritten(spark):
    rows = spark.read.parquet(tables("odd/bronze_trades.parquet"))
    paths = LayerPaths(run_folder(spark, "compaction-test"))
    bronze = paths.table("bronze")
    early, late = rows.where("ingestion_time < '2025-06-04T12:00:00Z'"), rows.where("ingestion_time >= '2025-06-04T12:00:00Z'")
    early.repartition(20).write.parquet(bronze)
    run_silver(spark, bronze, paths)
    table = PartTable(spark, paths.table("compacted"), rows.schema, "day")
    first = compact_days(spark.read.parquet(bronze), table, rows_per_file=300)
    before = table.index()
    assert first == sorted(before) and compact_days(spark.read.parquet(bronze), table, rows_per_file=300) == []
    assert table.versions() == [0]

    late.repartition(10).write.mode("append").parquet(bronze)
    changed = compact_days(spark.read.parquet(bronze), table, rows_per_file=300)
    assert changed[0] == "2025-06-04" and "2025-06-03" not in changed
    assert all(table.index()[day] == before[day] for day in before if day not in changed)
    assert spark_rows(table.read().select(rows.columns)) == spark_rows(rows)
    assert all(1 <= r.files <= -(-r.stored_rows // 300) for r in files_by_day(table).collect())

    # The stream goes on from its checkpoint: each trade once.
    run_silver(spark, bronze, paths)
    silver = spark.read.parquet(paths.table("silver"))
    assert silver.count() == silver.select("trade_id").distinct().count() > early.count() * 0.5
