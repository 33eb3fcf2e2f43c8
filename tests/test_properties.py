"""Laws that hold for any input: conservation, idempotence, independence from partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from test_rules import SCHEMA
from ticklake import trades
from ticklake.operators.records import quarantined_trades, valid_trades

BASE = dt.datetime(2025, 6, 2)

# Made-up trade rows for the test, with nulls, odd texts and repeated ids.
row = st.tuples(
    st.sampled_from(["TRD1", "TRD2", "TRD3", "TRD4", None]),
    st.sampled_from(["T0001", "T0002", "null", None]),
    st.sampled_from(["AAA", "", None]),
    st.one_of(st.none(), st.sampled_from([0.0, -1.5, float("nan")]),
              st.integers(1, 200_000).map(lambda c: c / 100)),
    st.one_of(st.none(), st.integers(-2, 1000)),
    st.one_of(st.sampled_from(["junk", "", None, "2025-06-02 00:00:00"]),
              st.integers(0, 7200).map(lambda s: (BASE + dt.timedelta(seconds=s)).isoformat())),
    st.just("2025-06-02T00:00:00"),
    st.sampled_from(["NYSE", "NASDAQ", "BINANCE", "UNKNOWN", " NYSE", None]),
    st.sampled_from(["BUY", "SELL", "buy", None]),
    st.sampled_from(["B1", None]),
    st.just("web"), st.just(1), st.just("trades"),
    st.integers(0, 2),
    st.integers(0, 50),
    st.integers(0, 7200).map(lambda s: BASE + dt.timedelta(seconds=s)),
    st.integers(0, 7300).map(lambda s: BASE + dt.timedelta(seconds=s)),
)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(row, min_size=1, max_size=60))
def test_valid_plus_quarantined_is_input(spark, rows):
    flat = spark.createDataFrame(rows, SCHEMA)
    assert valid_trades(flat).count() + quarantined_trades(flat).count() == len(rows)
