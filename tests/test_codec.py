"""The Avro codec and the topic partitioner, without Spark."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ticklake.functions import avro
from ticklake.functions.partitioner import key_partition, murmur2

TRADE_SCHEMA = {
    "type": "record", "name": "Trade", "namespace": "ex.markets",
    "fields": [
        {"name": "trade_id", "type": "string"},
        {"name": "symbol", "type": "string"},
        {"name": "price", "type": "double"},
        {"name": "trader_id", "type": "string", "default": "null"},
        {"name": "quantity", "type": ["null", "int"], "default": None},
        {"name": "trade_timestamp", "type": "string"},
        {"name": "ingestion_timestamp", "type": "string"},
        {"name": "exchange", "type": {"type": "enum", "name": "Exchange",
                                      "symbols": ["NYSE", "NASDAQ", "BINANCE", "UNKNOWN"]}, "default": "UNKNOWN"},
        {"name": "side", "type": {"type": "enum", "name": "Side", "symbols": ["BUY", "SELL", "UNKNOWN"]},
         "default": "UNKNOWN"},
        {"name": "broker", "type": ["null", "string"], "default": None},
        {"name": "metadata", "type": {"type": "record", "name": "Meta", "fields": [
            {"name": "source", "type": "string", "default": "producer"},
            {"name": "version", "type": "int", "default": 1}]}},
    ],
}

GOLDEN_RECORD = {
    "trade_id": "TRD100001", "symbol": "SYM01", "price": 100.5, "trader_id": "T0001", "quantity": 64,
    "trade_timestamp": "2024-01-01T09:00:00", "ingestion_timestamp": "2024-01-01T09:00:00",
    "exchange": "NASDAQ", "side": "BUY", "broker": None, "metadata": {"source": "web", "version": 1},
}
TS_HEX = "26" + "2024-01-01T09:00:00".encode().hex()
# Body of GOLDEN_RECORD, field by field, as the Avro specification lays it out.
GOLDEN_BODY = bytes.fromhex(
    "12" + b"TRD100001".hex() + "0a" + b"SYM01".hex() + "0000000000205940" + "0a" + b"T0001".hex()
    + "028001" + TS_HEX + TS_HEX + "02" + "00" + "00" + "06" + b"web".hex() + "02"
)


def decode(bodies, exact=True):
    """Records as dicts, None where the bytes are not one."""
    found, ok = avro.decode_records(TRADE_SCHEMA, *avro.binary_parts(pa.array(bodies, pa.binary())), exact=exact)
    return [r if fine else None for r, fine in zip(found.to_pylist(), ok)]


def encode(records, header=b""):
    layout = avro.spark_type(TRADE_SCHEMA)
    return avro.encode_records(TRADE_SCHEMA, pa.array(records, to_arrow_type(layout)), header)


def test_golden_body_encodes_and_decodes():
    values, errors = encode([GOLDEN_RECORD] * 2, b"xy")
    assert values.to_pylist() == [b"xy" + GOLDEN_BODY] * 2 and errors.null_count == 2
    assert decode([GOLDEN_BODY, GOLDEN_BODY]) == [GOLDEN_RECORD] * 2
    assert decode([]) == [] and len(encode([])[0]) == 0


@pytest.mark.parametrize(
    "body",
    [
        GOLDEN_BODY[:-1],  # truncated
        GOLDEN_BODY + b"\x00",  # a byte left over
        GOLDEN_BODY[:-8] + b"\x08" + GOLDEN_BODY[-7:],  # exchange index 4: past the last symbol
        bytes.fromhex("04ff41") + GOLDEN_BODY[10:],  # trade_id with invalid UTF-8
        GOLDEN_BODY[:20],  # ends inside the price
        b"",
        b"\x01" + GOLDEN_BODY[1:],  # a length below zero
        b"\xff" * 12,  # a number without an end
    ],
)
def test_bad_bodies_are_rejected(body):
    # Its neighbours in the batch are read all the same.
    assert decode([GOLDEN_BODY, body, GOLDEN_BODY]) == [GOLDEN_RECORD, None, GOLDEN_RECORD]


def test_a_character_split_between_texts_is_rejected():
    first = {**GOLDEN_RECORD, "trade_id": "aé", "symbol": "b"}
    body = encode([first])[0][0].as_py()
    assert decode([body]) == [first]
    # The same bytes, with the character's second byte moved into the next text.
    moved = b"\x04" + body[1:3] + b"\x04" + body[3:4] + body[5:]
    assert decode([moved, GOLDEN_BODY]) == [None, GOLDEN_RECORD]


def test_trailing_bytes_allowed_when_not_exact():
    assert decode([GOLDEN_BODY + b"\x00\x01"], exact=False) == [GOLDEN_RECORD]


text = st.text(max_size=40)
records = st.fixed_dictionaries({
    "trade_id": text, "symbol": text,
    "price": st.floats(allow_nan=False, allow_infinity=False),
    "trader_id": text,
    "quantity": st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
    "trade_timestamp": text, "ingestion_timestamp": text,
    "exchange": st.sampled_from(["NYSE", "NASDAQ", "BINANCE", "UNKNOWN"]),
    "side": st.sampled_from(["BUY", "SELL", "UNKNOWN"]),
    "broker": st.one_of(st.none(), text),
    "metadata": st.fixed_dictionaries({"source": text, "version": st.integers(-(2**31), 2**31 - 1)}),
})


@settings(max_examples=200, deadline=None)
@given(st.lists(records, max_size=6))
def test_round_trip(recs):
    values, errors = encode(recs)
    assert errors.null_count == len(recs) and decode(values.to_pylist()) == recs


def test_writer_refuses_what_does_not_fit():
    bad = [{**GOLDEN_RECORD, "exchange": "nyse"}, {**GOLDEN_RECORD, "trade_id": None}, {**GOLDEN_RECORD, "metadata": None}, None]
    values, errors = encode([*bad, GOLDEN_RECORD])
    assert values.to_pylist() == [None] * 4 + [GOLDEN_BODY]
    assert errors.to_pylist()[0] == "not an enum symbol" and errors.null_count == 1
    layout = avro.spark_type(TRADE_SCHEMA)
    for column, kind in (("quantity", "double"), ("quantity", "long"), ("price", "string")):
        fields = [T.StructField(f.name, getattr(T, kind.capitalize() + "Type")() if f.name == column else f.dataType) for f in layout.fields]
        value = {"double": 1.5, "long": 2**31, "string": "x"}[kind]
        with pytest.raises(pa.ArrowInvalid):
            avro.encode_records(TRADE_SCHEMA, pa.array([{**GOLDEN_RECORD, column: value}], to_arrow_type(T.StructType(fields))))


def test_spark_type_and_merge():
    v2 = json.loads(json.dumps(TRADE_SCHEMA))
    v2["fields"].append({"name": "order_type", "type": ["null", "string"], "default": None})
    merged = avro.merge_struct_types([avro.spark_type(TRADE_SCHEMA), avro.spark_type(v2)])
    assert merged.fieldNames()[-1] == "order_type"
    assert merged["metadata"].dataType.fieldNames() == ["source", "version"]


# Published test vectors of the topic client's murmur2.
MURMUR2 = {
    b"21": -973932308, b"foobar": -790332482, b"a-little-bit-long-string": -985981536,
    b"a-little-bit-longer-string": -1486304829,
    b"lkjh234lh9fiuh90y23oiuhsafujhadof229phr9h19h89h8": -58897971, b"abc": 479470107,
}


@pytest.mark.parametrize("key,expected", MURMUR2.items())
def test_murmur2_vectors(key, expected):
    assert murmur2(key) == expected


def test_partition_in_range():
    for i in range(200):
        assert 0 <= key_partition(f"T{i:04d}".encode(), 6) < 6
