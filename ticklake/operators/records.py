"""Flattening nested records and the data-quality rules of the silver layer."""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake import trades
from ticklake.functions.times import parse_event_time


def leaf_paths(schema: T.StructType, prefix: str = "") -> list[tuple[str, str]]:
    """(leaf name, dotted path) of every non-struct field, depth first."""
    out: list[tuple[str, str]] = []
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            out.extend(leaf_paths(f.dataType, path + "."))
        else:
            out.append((f.name, path))
    return out


def flatten_record(
    df: DataFrame,
    record: str = "data",
    *,
    order: Sequence[str] | None = None,
    keep: Sequence[str] = trades.LINEAGE,
) -> DataFrame:
    """Lift the leaves of struct column ``record`` to top-level columns under their leaf names.

    A NULL record or sub-record gives NULL leaves. ``order`` fixes the
    column order (defaults to the leaves' own order); ``keep`` columns follow.
    """
    leaves = leaf_paths(df.schema[record].dataType, record + ".")
    by_name = {name: F.col(path).alias(name) for name, path in leaves}
    names = list(order) if order is not None else [n for n, _ in leaves]
    return df.select(*[by_name[n] for n in names], *keep)


def flatten_bronze(bronze: DataFrame) -> DataFrame:
    """Bronze (nested record plus lineage) to the flat trade layout, trader_id second; fields of later schemas follow the known ones."""
    later = [name for name, _ in leaf_paths(bronze.schema["data"].dataType) if name not in trades.CONTENT_COLUMNS]
    return flatten_record(bronze, "data", order=[*trades.CONTENT_COLUMNS, *later])


@dataclass(frozen=True)
class RuleSet:
    """What the ten rules accept; two sets can be held against each other row by row.

    With ``forgiving_text``, side and exchange may differ from the accepted
    values in the case of A to Z and in spaces around them. A trade may lie up to
    ``future_seconds`` after its ingestion.
    """

    sides: tuple[str, ...] = tuple(trades.VALID_SIDES)
    exchanges: tuple[str, ...] = tuple(trades.VALID_EXCHANGES)
    forgiving_text: bool = False
    future_seconds: int = 0

    def accepts(self, column: str, values: Sequence[str]) -> Column:
        text = F.col(column)
        if self.forgiving_text:
            text = F.translate(F.trim(text), ascii_lowercase, ascii_uppercase)
        return text.isin(list(values))

    def latest(self, ingested: Column) -> Column:
        return ingested + F.make_interval(secs=F.lit(self.future_seconds)) if self.future_seconds else ingested


#: The rules that silver applies.
SILVER_RULES = RuleSet()


def rule_failures(event_time: Column, rules: RuleSet = SILVER_RULES) -> list[tuple[str, Column]]:
    """The ten silver rules as (reason, fails) pairs, in reporting order.

    Each ``fails`` column is never NULL, so a row always lands on exactly
    one side. Value rules only fire when their type rule passed, so one bad
    field gives one reason. ``event_time`` is the parsed trade_timestamp.
    """
    c = F.col
    price_ok = ~F.isnan(c("price")) & (c("price") < float("inf")) & (c("price") > 0)
    not_after = F.coalesce(event_time <= rules.latest(c("ingestion_time")), F.lit(False))
    return [
        ("missing_trade_id", c("trade_id").isNull()),
        ("missing_trader_id", c("trader_id").isNull()),
        ("invalid_price_type", c("price").isNull()),
        ("invalid_price_value", c("price").isNotNull() & ~price_ok),
        ("invalid_quantity_type", c("quantity").isNull()),
        ("invalid_quantity_value", c("quantity").isNotNull() & (c("quantity") <= 0)),
        ("invalid_trade_timestamp", event_time.isNull()),
        ("future_trade_timestamp", event_time.isNotNull() & ~not_after),
        ("invalid_side", ~F.coalesce(rules.accepts("side", rules.sides), F.lit(False))),
        ("invalid_exchange", ~F.coalesce(rules.accepts("exchange", rules.exchanges), F.lit(False))),
    ]


def with_rule_verdict(flat: DataFrame) -> DataFrame:
    """Add ``event_time`` (parsed trade_timestamp) and ``dlq_reason``.

    ``dlq_reason`` joins every failed rule's reason in rule order with
    ', '; it is the empty text for a valid row.
    """
    parsed = flat.withColumn("event_time", parse_event_time(F.col("trade_timestamp")))
    return parsed.withColumn("dlq_reason", failed_reasons(F.col("event_time")))


def rule_passes(event_time: Column) -> list[Column]:
    """The ten rules as plain conjuncts that hold exactly when the row is valid.

    Written as simple comparisons so the scan can take the null, range and
    set checks as pushed filters and skip row groups that cannot pass.
    """
    c = F.col
    return [
        c("trade_id").isNotNull(),
        c("trader_id").isNotNull(),
        c("price").isNotNull(),
        c("price") > 0,
        ~F.isnan(c("price")),
        c("price") < float("inf"),
        c("quantity").isNotNull(),
        c("quantity") > 0,
        event_time.isNotNull(),
        event_time <= c("ingestion_time"),
        c("side").isin(trades.VALID_SIDES),
        c("exchange").isin(trades.VALID_EXCHANGES),
    ]


def valid_trades(flat: DataFrame) -> DataFrame:
    """Rows passing all rules, with trade_timestamp replaced by the parsed time."""
    parsed = flat.withColumn("event_time", parse_event_time(F.col("trade_timestamp")))
    ok = None
    for cond in rule_passes(F.col("event_time")):
        ok = cond if ok is None else ok & cond
    cols = [F.col("event_time").alias(c) if c == "trade_timestamp" else F.col(c) for c in flat.columns]
    return parsed.where(ok).select(*cols)


def failed_reasons(event_time: Column, rules: RuleSet = SILVER_RULES) -> Column:
    """Every failed rule's reason in rule order, joined by ', '; the empty text for a valid row."""
    return F.concat_ws(", ", *[F.when(fails, F.lit(reason)) for reason, fails in rule_failures(event_time, rules)])


def quarantined_trades(flat: DataFrame) -> DataFrame:
    """Rows failing a rule, unchanged (raw trade_timestamp text), plus ``dlq_reason``."""
    judged = with_rule_verdict(flat)
    return judged.where(F.col("dlq_reason") != "").select(*flat.columns, "dlq_reason")


def rule_flags(flat: DataFrame) -> DataFrame:
    """One boolean column per rule, ``fails_<reason>``, for counting."""
    parsed = flat.withColumn("event_time", parse_event_time(F.col("trade_timestamp")))
    return parsed.select(
        "*", *[fails.alias(f"fails_{reason}") for reason, fails in rule_failures(F.col("event_time"))]
    )


def missing_trader(df: DataFrame, sentinels: Sequence[str] = trades.MISSING_TRADER_SENTINELS) -> DataFrame:
    """Rows whose trader is NULL or exactly one of the sentinel texts."""
    trader = F.col("trader_id")
    return df.where(trader.isNull() | trader.isin(list(sentinels)))
