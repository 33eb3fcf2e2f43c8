"""Valid but extreme values pass every layer, and drafts must be exactly one JSON object."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F

from test_contract import GOOD
from test_codec import TRADE_SCHEMA
from ticklake.operators.contract import check_drafts
from ticklake.operators.dedup import _combine, _select

import json


def test_earliest_rows_keep_old_dates():
    old, new = dt.datetime(1600, 1, 1), dt.datetime(2025, 6, 2)
    rows = pa.record_batch({"trade_id": ["a", "b", "a", "b"], "offset": [5, 2, 1, 3], "at": pa.array([new, old, old, new], pa.timestamp("us"))})
    for step in (_combine, _select):
        got = [r for b in step("trade_id", ["offset"])(iter([rows])) for r in b.to_pylist()]
        assert got == [{"trade_id": "b", "offset": 2, "at": old}, {"trade_id": "a", "offset": 1, "at": old}]


def test_draft_is_one_whole_object(spark):
    good = json.dumps(GOOD)
    cases = {good: True, f" {good} ": True, good + " x": False, good + good: False, f"{good},{good}": False,
             good + '],["': False, good[:-1] + ', "trader_id": "T9"}': True, f"[{good}]": False, "": False}
    df = spark.createDataFrame([(k,) for k in cases], "payload string")
    got = {r.payload: r.payload_is_object for r in check_drafts(df, json.dumps(TRADE_SCHEMA) if isinstance(TRADE_SCHEMA, dict) else TRADE_SCHEMA).collect()}
    assert got == cases
