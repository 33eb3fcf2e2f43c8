"""The star schema keeps its keys over several loads and stores each trade once."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import tables
from ticklake.plans.warehouse import FACT_COLUMNS, StarSchema, trade_star_schema
from ticklake.session import run_folder


def _read(spark, name):
    return spark.read.parquet(tables(f"sf0.001/{name}.parquet"))


def test_later_loads_keep_keys_and_add_each_trade_once(spark):
    silver, listed = _read(spark, "silver_trades"), _read(spark, "listed_symbols")
    some, few = silver.where(F.crc32("trade_id") % 3 == 0), listed.where(F.crc32("symbol") % 2 == 0)
    star = StarSchema(spark, run_folder(spark, "star"))
    star.load(some, few)
    before = {d: {tuple(r) for r in star.read(d).collect()} for d in ("trader", "symbol", "broker", "trade")}
    # A second load brings more, a third one nothing.
    for _ in range(2):
        star.load(silver, listed)
    for table, rows in before.items():
        stored = [tuple(r) for r in star.read(table).collect()]
        assert rows < set(stored) and len(set(stored)) == len(stored)
    assert star.read("trade").count() == silver.count()
    for dimension in ("trader", "symbol", "broker"):
        members = star.read(dimension).collect()
        assert len({m[0] for m in members}) == len({m[1] for m in members}) == len(members)
        assert sorted(m[0] for m in members if m[0] < 1) == ([] if dimension == "trader" else [-1])


def test_facts_lead_back_to_their_texts(spark):
    facts = trade_star_schema(spark, tables("sf0.001"))
    assert facts.columns == FACT_COLUMNS
    star = StarSchema(spark, facts.inputFiles()[0].rsplit("/trade/", 1)[0])
    joined = facts.join(star.read("trader"), "trader_key").join(star.read("symbol"), "symbol_key").join(star.read("broker"), "broker_key")
    got = {r.trade_id: (r.trade_date, r.trader_id, r.symbol, r.broker, r.quantity, round(r.trade_value, 2)) for r in joined.collect()}
    listed = {r.symbol for r in _read(spark, "listed_symbols").collect()}
    want = {r.trade_id: (r.trade_timestamp.date(), r.trader_id, r.symbol if r.symbol in listed else None, (r.broker or "").strip(" ") or None,
                         r.quantity, round(round(r.price * 100) * r.quantity / 100, 2)) for r in _read(spark, "silver_trades").collect()}
    assert got == want
