"""Frame decoding against the Java Avro library bundled with Spark, and bronze's frame split."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from conftest import tables
from ticklake.plans import ingest
from ticklake.streaming import jobs

LEAVES = ["trade_id", "symbol", "price", "trader_id", "quantity", "trade_timestamp", "ingestion_timestamp",
          "exchange", "side", "broker"]


def _java_decode(spark, schemas: dict[int, str], sid: int, body: bytes):
    """Decode with org.apache.avro; None when it fails, leaves bytes over, or repairs bad UTF-8."""
    jvm = spark.sparkContext._jvm
    schema = jvm.org.apache.avro.Schema.Parser().parse(schemas[sid])
    reader = jvm.org.apache.avro.generic.GenericDatumReader(schema)
    decoder = jvm.org.apache.avro.io.DecoderFactory.get().binaryDecoder(bytearray(body), None)
    try:
        text = reader.read(None, decoder).toString()
        if not decoder.isEnd():
            return None
    except Exception:
        return None
    if "�" in text:
        return None
    return json.loads(text)


def _same(a, b):
    # The Java record printer writes NaN as the string "NaN".
    if isinstance(a, float) and math.isnan(a):
        return b == "NaN" or (isinstance(b, float) and math.isnan(b))
    return a == b


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decode_by_schema_id_matches_java_avro(spark, folder):
    path = tables(folder)
    schemas = {r.schema_id: r.schema_json for r in spark.read.parquet(f"{path}/trade_schemas.parquet").collect()}
    msgs = spark.read.parquet(f"{path}/trade_messages.parquet").dropDuplicates(["topic", "partition", "offset"])
    values = {(r.topic, r.partition, r.offset): r.value for r in msgs.collect()}
    decoded = {(r.topic, r.partition, r.offset): r for r in ingest.decode_by_schema_id(spark, path).collect()}
    checked = 0
    for key, row in decoded.items():
        want = _java_decode(spark, schemas, row.schema_id, bytes(values[key][5:]))
        if want is None:
            assert row.trade_id is None and row.price is None
            continue
        checked += 1
        for leaf in LEAVES:
            assert _same(getattr(row, leaf), want[leaf]), (key, leaf)
        assert (row.source, row.version) == (want["metadata"]["source"], want["metadata"]["version"])
        assert row.order_type == want.get("order_type")
    assert checked > 0


def test_every_message_lands_once_in_bronze_or_frame_quarantine(spark):
    path = tables("odd")
    key = ["topic", "partition", "offset"]
    good = jobs.bronze_ingest(spark, path).select(*key)
    bad = jobs.bronze_frame_quarantine(spark, path).select(*key)
    distinct = spark.read.parquet(f"{path}/trade_messages.parquet").select(*key).distinct()
    assert good.count() == good.distinct().count()
    assert good.join(bad, key).count() == 0
    both = good.unionByName(bad)
    assert both.count() == distinct.count() and both.exceptAll(distinct).count() == 0


def test_frame_reasons_follow_the_header(spark):
    path = tables("sf0.001")
    bad = {(r.partition, r.offset): r for r in jobs.bronze_frame_quarantine(spark, path).collect()}
    headers = {(r.partition, r.offset): r for r in ingest.frame_header_check(spark, path).collect()}
    for k, row in bad.items():
        h = headers[k]
        if row.reason == "null_value":
            assert row.value is None and h.magic is None
        elif row.reason == "short_frame":
            assert len(row.value) < 5 and row.schema_id is None
        elif row.reason == "bad_magic":
            assert h.magic != 0
        elif row.reason == "unknown_schema_id":
            assert h.magic == 0 and not h.known_schema and row.schema_id == h.schema_id
        else:
            assert row.reason == "undecodable_body" and h.known_schema


def test_fixed_schema_decode_reads_what_the_header_names_too(spark):
    path = tables("sf0.001")
    fixed = ingest.decode_fixed_schema(spark, path).where(F.col("trade_id").isNotNull())
    by_id = ingest.decode_by_schema_id(spark, path).where("schema_id = 1 AND trade_id IS NOT NULL")
    cols = ["topic", "partition", "offset", *LEAVES]
    assert by_id.select(*cols).exceptAll(fixed.select(*cols)).count() == 0
