"""Degrading a clean trade table on purpose, to stress a pipeline with one's own data.

Every random choice is a hash of a seed, a salt naming the choice, and a row
key, so equal seeds and inputs give equal output under any partitioning and
on task retries. Operators that copy earlier rows number arrivals with a
distributed scan, never a single-task window.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake import trades
from ticklake.functions.times import iso_text
from ticklake.operators.ordering import number_rows

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, salt: str, *keys: Column) -> Column:
    """A draw in [0, 1) from the seed, a salt and row keys."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *keys)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)


def pick(seed: int, salt: str, n: Column | int, *keys: Column) -> Column:
    """A draw from 0 to n - 1, about equally likely."""
    n_col = n if isinstance(n, Column) else F.lit(n)
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), *keys), n_col.cast("long")).cast("int")


def backdate(df: DataFrame, seed: int, *, event_time: str = "trade_timestamp", key: str = "trade_id") -> DataFrame:
    """Move event times back in lateness bands.

    60% unchanged; 25% by 10 to 60 whole seconds; 10% by 2 to 5 whole
    minutes; 5% by 10 to 15 whole minutes. Every other column is unchanged.
    """
    k = F.col(key)
    u = uniform(seed, "band", k)
    shift_s = (
        F.when(u < 0.60, F.lit(0))
        .when(u < 0.85, 10 + pick(seed, "seconds", 51, k))
        .when(u < 0.95, 60 * (2 + pick(seed, "minutes", 4, k)))
        .otherwise(60 * (10 + pick(seed, "long-minutes", 6, k)))
    )
    moved = F.timestamp_micros(F.unix_micros(F.col(event_time)) - shift_s.cast("long") * 1_000_000)
    return df.withColumn(event_time, moved)


def skew_keys(df: DataFrame, seed: int, *, column: str = "trader_id", key: str = "trade_id",
              heavy: int = 10, total: int = 1000, heavy_share: float = 0.7) -> DataFrame:
    """Reassign keys so ``heavy_share`` of rows fall on the first ``heavy`` of ``total`` traders.

    Traders are 'T0001' to 'T1000'; a heavy row gets one of the heavy
    traders, any other one of the rest, each about equally likely.
    """
    k = F.col(key)
    n = F.when(
        uniform(seed, "heavy", k) < heavy_share, 1 + pick(seed, "heavy-trader", heavy, k)
    ).otherwise(heavy + 1 + pick(seed, "light-trader", total - heavy, k))
    return df.withColumn(column, F.concat(F.lit("T"), F.lpad(n.cast("string"), 4, "0")))


def _copy_slots(
    df: DataFrame,
    seed: int,
    salt: str,
    *,
    share: float,
    window: int,
    order: Sequence[str],
    content: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Number arrivals and pick slots to replace with a copy of a recent kept slot.

    Returns (kept slots, replaced slots joined to their source's content as
    ``src_<column>``). Position 1 is always kept. A replaced slot copies one
    of the ``window`` nearest earlier kept slots, equally likely.

    Whether a slot is replaced follows from its position alone, so a replaced
    one finds the kept ones before it without another look at the table.
    """
    replaced = lambda position: (uniform(seed, salt, position) < share) & (position > 1)
    positioned = number_rows(df, list(order), name="position")
    at, reach = F.col("position"), int(2 * window / (1 - share)) + 64  # far more than hold ``window`` kept slots
    earlier = F.filter(F.sequence(F.greatest(at - reach, F.lit(1)), at - 1), lambda position: ~replaced(position))
    targets = positioned.where(replaced(at)).withColumn("_earlier", earlier)
    back = 1 + pick(seed, salt + "-source", F.least(F.lit(window), F.size("_earlier")), at)
    targets = targets.withColumn("_source", F.element_at("_earlier", -back)).drop("_earlier")
    kept = positioned.where(~replaced(at))
    sources = kept.select(at.alias("_source"), *[F.col(c).alias(f"src_{c}") for c in content])
    return kept, targets.join(sources, "_source")


def _slot_columns(df: DataFrame) -> list[str]:
    return ["position", *[c for c in df.columns if c != "position"]]


def exact_duplicates(df: DataFrame, seed: int, *, share: float = 0.05, window: int = 100,
                     order: Sequence[str] = (*trades.ARRIVAL_ORDER, "trade_id"),
                     content: Sequence[str] = tuple(trades.CONTENT_COLUMNS)) -> DataFrame:
    """Replace about ``share`` of arrivals with exact content copies of recent earlier kept trades.

    One output row per input row at the same position; lineage columns stay
    the slot's own.
    """
    kept, replaced = _copy_slots(df, seed, "exact-copy", share=share, window=window, order=order, content=content)
    cols = _slot_columns(kept)
    copied = replaced.select(*[F.col(f"src_{c}").alias(c) if c in content else F.col(c) for c in cols])
    return kept.select(*cols).unionByName(copied)


def amended_duplicates(df: DataFrame, seed: int, *, share: float = 0.05, window: int = 100,
                       order: Sequence[str] = (*trades.ARRIVAL_ORDER, "trade_id"),
                       content: Sequence[str] = tuple(trades.CONTENT_COLUMNS)) -> DataFrame:
    """Replace about ``share`` of arrivals with amended copies of recent earlier kept trades.

    A copy keeps the source's content except a new price (100.00 to
    1000.00, 2 decimals), a new quantity (1 to 1000) and an event time equal
    to the slot's own arrival time.
    """
    kept, replaced = _copy_slots(df, seed, "amended-copy", share=share, window=window, order=order, content=content)
    cols = _slot_columns(kept)
    p = F.col("position")
    new_values = {
        "price": ((10_000 + pick(seed, "amended-price", 90_001, p)) / 100).cast("double"),
        "quantity": (1 + pick(seed, "amended-quantity", 1000, p)).cast("int"),
        "trade_timestamp": F.col("kafka_timestamp"),
    }
    copied = replaced.select(
        *[new_values[c].alias(c) if c in new_values else (F.col(f"src_{c}").alias(c) if c in content else F.col(c))
          for c in cols]
    )
    return kept.select(*cols).unionByName(copied)


# Field faults a producer makes, by group: (group share, [fault names]).
FAULT_GROUPS = [
    (0.03, ["absent:price", "absent:quantity", "absent:symbol", "absent:trader_id"]),
    (0.03, ["text:price", "text:quantity", "bad:trade_timestamp"]),
    (0.02, ["null:price", "null:quantity", "null:symbol"]),
    (0.02, ["bad:symbol"]),
]

# Record fields in the order a producer writes them; metadata holds source and version.
RECORD_FIELDS = ["trade_id", "trader_id", "symbol", "price", "quantity", "trade_timestamp",
                 "ingestion_timestamp", "exchange", "broker", "side"]


def _json_value(c: Column) -> Column:
    """JSON text of one value (strings quoted and escaped, NULL as null)."""
    return F.regexp_extract(F.to_json(F.array(c)), r"^\[(.*)\]$", 1)


def _member(name: str, value: Column) -> Column:
    return F.concat(F.lit(f'"{name}":'), value)


def corrupt_fields(df: DataFrame, seed: int, *, key: str = "trade_id", draw_by: str | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Turn trade rows into JSON records with at most one producer field fault each.

    Returns (``keep`` columns, trade_id, fault, record). ``fault`` is 'none' for about 90% of
    rows; otherwise one of the faults in ``FAULT_GROUPS`` (absent field,
    number as text, bad timestamp, JSON null, unknown symbol), chosen from
    the seed and the column ``draw_by`` (the row key unless given). Apart from its fault, a record equals the row;
    trade_timestamp is written as UTC 'YYYY-MM-DDTHH:MM:SS.ffffff'.
    """
    k = F.col(draw_by or key)
    u = uniform(seed, "fault", k)
    fault = F.when(u < 1 - sum(g for g, _ in FAULT_GROUPS), F.lit("none"))
    edge = 1 - sum(g for g, _ in FAULT_GROUPS)
    for i, (share, names) in enumerate(FAULT_GROUPS):
        edge += share
        choice = pick(seed, f"fault-group-{i}", len(names), k)
        named = F.element_at(F.array(*[F.lit(n) for n in names]), choice + 1)
        fault = fault.when(u < edge, named)
    fault = fault.otherwise(F.lit("none"))
    with_fault = df.withColumn("fault", fault)
    f = F.col("fault")
    values = {c: _json_value(F.col(c)) for c in RECORD_FIELDS}
    values["trade_timestamp"] = _json_value(iso_text(F.col("trade_timestamp")))
    members = []
    for name in RECORD_FIELDS:
        v = values[name]
        v = F.when(f == f"null:{name}", F.lit("null")).otherwise(v)
        if name in ("price", "quantity"):
            v = F.when(f == f"text:{name}", _json_value(F.col(name).cast("string"))).otherwise(v)
        if name == "trade_timestamp":
            v = F.when(f == "bad:trade_timestamp", F.lit('"INVALID_TIMESTAMP"')).otherwise(v)
        if name == "symbol":
            v = F.when(f == "bad:symbol", F.lit('"INVALID_XYZ"')).otherwise(v)
        members.append(F.when(f != f"absent:{name}", _member(name, v)))
    meta = F.concat(
        F.lit("{"), _member("source", _json_value(F.col("source"))), F.lit(","),
        _member("version", _json_value(F.col("version"))), F.lit("}"),
    )
    members.append(_member("metadata", meta))
    record = F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))
    return with_fault.select(*keep, key, "fault", record.alias("record"))


def fault_chain(df: DataFrame, seed: int) -> DataFrame:
    """Skew, backdating, exact copies, amended copies, then field corruption, in that order.

    Returns (position, kafka_timestamp, trade_id, fault, record): the dirty
    feed a producer would emit, one JSON record per arrival slot. Field
    faults are drawn per slot, so a clean copy of a trade can follow a corrupt one.
    """
    skewed = skew_keys(df, seed)
    late = backdate(skewed, seed)
    copied = exact_duplicates(late, seed)
    amended = amended_duplicates(copied.drop("position"), seed)
    return corrupt_fields(amended, seed, draw_by="position", keep=("position", "kafka_timestamp"))
