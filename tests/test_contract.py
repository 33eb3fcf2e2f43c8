"""The writer-schema contract on JSON drafts."""

from __future__ import annotations

import json

import pytest

from test_codec import TRADE_SCHEMA
from ticklake.operators.contract import check_drafts

# A made-up producer draft, for the test.
GOOD = {
    "trade_id": "TRD1", "trader_id": "T0001", "symbol": "SYM", "price": 101.25, "quantity": 5,
    "trade_timestamp": "2025-06-02T00:00:00.000001", "ingestion_timestamp": "2025-06-02T00:00:00.000002",
    "exchange": "NYSE", "broker": "Brûlé & Fils", "side": "BUY", "metadata": {"source": "web", "version": 1},
}


def _without(key):
    d = dict(GOOD)
    d.pop(key)
    return json.dumps(d)


def _with(**kw):
    return json.dumps({**GOOD, **kw})


CASES = [
    (json.dumps(GOOD), None, None),
    (_without("trader_id"), None, None),
    (_without("quantity"), None, None),
    (_without("exchange"), None, None),
    (_without("broker"), None, None),
    (_with(extra="ignored"), None, None),
    (_with(quantity=None), None, None),
    (_with(price=-5), None, None),
    (_with(metadata={}), None, None),
    (_without("price"), "price", "absent"),
    (_without("symbol"), "symbol", "absent"),
    (_without("metadata"), "metadata", "absent"),
    (_with(price=None), "price", "null"),
    (_with(trade_id=None), "trade_id", "null"),
    (_with(side=None), "side", "null"),
    (_with(price="101.25"), "price", "wrong_type"),
    (_with(quantity="5"), "quantity", "wrong_type"),
    (_with(quantity=5.5), "quantity", "wrong_type"),
    (_with(quantity=1.0), "quantity", "wrong_type"),
    (_with(quantity=2**31), "quantity", "wrong_type"),
    (_with(trader_id=7), "trader_id", "wrong_type"),
    (_with(metadata="web"), "metadata", "wrong_type"),
    (_with(metadata={"source": None}), "metadata", "null"),
    (_with(metadata={"version": "1"}), "metadata", "wrong_type"),
    (_with(exchange="nyse"), "exchange", "bad_symbol"),
    (_with(side="Sell"), "side", "bad_symbol"),
    (_with(price=None, symbol=None), "symbol", "null"),
    ('{"trade_id": "TRD1", "price": 1', "(payload)", "unparsable"),
    ("[1, 2]", "(payload)", "unparsable"),
]


@pytest.fixture(scope="module")
def checked(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _, _) in enumerate(CASES)], "draft_id bigint, payload string")
    return {r.draft_id: r for r in check_drafts(df, json.dumps(TRADE_SCHEMA)).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_verdict(checked, i):
    _, field, problem = CASES[i]
    row = checked[i]
    assert (row.problem_field, row.problem) == (field, problem)
    assert (row.record is None) == (problem is not None)


def test_defaults_and_values(checked):
    assert checked[1].record.trader_id == "null"
    assert checked[2].record.quantity is None
    assert checked[3].record.exchange == "UNKNOWN"
    assert checked[8].record.metadata.source == "producer" and checked[8].record.metadata.version == 1
    assert checked[0].record.broker == "Brûlé & Fils" and checked[0].record.price == 101.25


def test_message_key(checked):
    assert checked[0].message_key == "T0001"
    assert checked[1].message_key == "UNKNOWN"
    assert checked[20].message_key is None
    assert checked[27].message_key is None and checked[27].payload_is_object is False
