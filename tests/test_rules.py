"""The ten silver rules, one case per reason, boundaries and several failures."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticklake import trades
from ticklake.operators.records import quarantined_trades, valid_trades

BASE = {
    "trade_id": "TRD100001", "trader_id": "T0001", "symbol": "SYM01", "price": 100.5, "quantity": 64,
    "trade_timestamp": "2024-01-01T09:00:00", "ingestion_timestamp": "2024-01-01T09:00:00",
    "exchange": "NASDAQ", "side": "BUY", "broker": None, "source": "web", "version": 1,
    "topic": "trades", "partition": 0, "offset": 1,
    "kafka_timestamp": dt.datetime(2024, 1, 1, 9, 0, 1), "ingestion_time": dt.datetime(2024, 1, 1, 9, 0, 2),
}
SCHEMA = (
    "trade_id string, trader_id string, symbol string, price double, quantity int, trade_timestamp string, "
    "ingestion_timestamp string, exchange string, side string, broker string, source string, version int, "
    "topic string, partition int, offset bigint, kafka_timestamp timestamp, ingestion_time timestamp"
)

CASES = [
    ({}, ""),
    ({"trade_id": None}, "missing_trade_id"),
    ({"trader_id": None}, "missing_trader_id"),
    ({"trader_id": "null"}, ""),
    ({"symbol": "INVALID_XYZ"}, ""),
    ({"broker": "B1"}, ""),
    ({"price": None}, "invalid_price_type"),
    ({"price": 0.0}, "invalid_price_value"),
    ({"price": -1.0}, "invalid_price_value"),
    ({"price": float("nan")}, "invalid_price_value"),
    ({"price": float("inf")}, "invalid_price_value"),
    ({"quantity": None}, "invalid_quantity_type"),
    ({"quantity": 0}, "invalid_quantity_value"),
    ({"trade_timestamp": "INVALID_TIMESTAMP"}, "invalid_trade_timestamp"),
    ({"trade_timestamp": "2024-01-01"}, "invalid_trade_timestamp"),
    ({"trade_timestamp": "2024-01-01T09:00:00Z"}, "invalid_trade_timestamp"),
    ({"trade_timestamp": "01/01/2024 09:00"}, "invalid_trade_timestamp"),
    ({"trade_timestamp": "2024-13-01T09:00:00"}, "invalid_trade_timestamp"),
    ({"trade_timestamp": "2024-01-01 09:00:01.5"}, ""),
    ({"trade_timestamp": "2024-01-01T09:00:02"}, ""),
    ({"trade_timestamp": "2024-01-01T09:00:02.000001"}, "future_trade_timestamp"),
    ({"side": "UNKNOWN"}, "invalid_side"),
    ({"side": "buy"}, "invalid_side"),
    ({"side": None}, "invalid_side"),
    ({"exchange": "UNKNOWN"}, "invalid_exchange"),
    ({"exchange": " NYSE"}, "invalid_exchange"),
    ({"quantity": None, "side": "UNKNOWN", "exchange": "UNKNOWN"},
     "invalid_quantity_type, invalid_side, invalid_exchange"),
]


@pytest.fixture(scope="module")
def judged(spark):
    rows = [tuple({**BASE, **change, "offset": i}[c] for c in trades.FLAT_COLUMNS) for i, (change, _) in enumerate(CASES)]
    flat = spark.createDataFrame(rows, SCHEMA)
    bad = {r.offset: r.dlq_reason for r in quarantined_trades(flat).collect()}
    good = {r.offset: r for r in valid_trades(flat).collect()}
    return bad, good


@pytest.mark.parametrize("i", range(len(CASES)))
def test_rule_case(judged, i):
    bad, good = judged
    expected = CASES[i][1]
    if expected:
        assert bad.get(i) == expected and i not in good
    else:
        assert i in good and i not in bad


def test_valid_plus_quarantined_is_input(judged):
    bad, good = judged
    assert len(bad) + len(good) == len(CASES) and not set(bad) & set(good)


def test_valid_rows_carry_parsed_time(spark):
    flat = spark.createDataFrame([tuple(BASE[c] for c in trades.FLAT_COLUMNS)], SCHEMA)
    row = valid_trades(flat).select(F.col("trade_timestamp").cast("string").alias("t")).first()
    assert row.t == "2024-01-01 09:00:00"
