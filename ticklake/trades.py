"""The trade data model: column layouts, rule names and value domains."""

from __future__ import annotations

# Lineage columns carried from the topic envelope through every layer.
LINEAGE = ["topic", "partition", "offset", "kafka_timestamp", "ingestion_time"]

# Arrival order of messages: broker time, then partition, then offset.
ARRIVAL_ORDER = ["kafka_timestamp", "partition", "offset"]

# A message is identified by where it landed.
MESSAGE_KEY = ["topic", "partition", "offset"]

# Record leaves in wire (Avro field) order, with metadata's leaves lifted.
WIRE_LEAVES = [
    "trade_id", "symbol", "price", "trader_id", "quantity", "trade_timestamp",
    "ingestion_timestamp", "exchange", "side", "broker", "source", "version",
]

# Flat silver layout: like the wire order but with trader_id second.
FLAT_COLUMNS = [
    "trade_id", "trader_id", "symbol", "price", "quantity", "trade_timestamp",
    "ingestion_timestamp", "exchange", "side", "broker", "source", "version",
] + LINEAGE

# Content columns of a flat trade (everything but lineage).
CONTENT_COLUMNS = FLAT_COLUMNS[:12]

# Accepted values of the two enumerated fields (exact, case-sensitive).
VALID_SIDES = ["BUY", "SELL"]
VALID_EXCHANGES = ["NYSE", "NASDAQ", "BINANCE"]

# Silver rule failure reasons, in the order they are reported.
RULE_REASONS = [
    "missing_trade_id",
    "missing_trader_id",
    "invalid_price_type",
    "invalid_price_value",
    "invalid_quantity_type",
    "invalid_quantity_value",
    "invalid_trade_timestamp",
    "future_trade_timestamp",
    "invalid_side",
    "invalid_exchange",
]

# Trader ids that stand for "no trader": the producer writes the text 'null'
# when the field was absent.
MISSING_TRADER_SENTINELS = ["null"]

# Frame outcomes, in the order they are checked.
FRAME_OUTCOMES = ["null_value", "short_frame", "bad_magic", "unknown_schema_id", "undecodable_body"]

# Gold window length and the allowed lateness of event time.
WINDOW = "15 minutes"
WATERMARK_DELAY = "10 minutes"
