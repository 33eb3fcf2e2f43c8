"""Batch jobs about what was traded: sessions, positions, versions, and totals restated with late trades.

Each job takes the session and the folder holding the tables, and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake import trades
from ticklake.functions.money import cents, cents_to_amount, half_up_mean
from ticklake.operators.dedup import drop_repeated_landings
from ticklake.operators.ordering import latest_before, number_runs, running_max_before
from ticklake.operators.records import SILVER_RULES, RuleSet, failed_reasons, flatten_bronze, valid_trades
from ticklake.functions.times import parse_event_time
from ticklake.session import pin_utc
from ticklake.sources.tables import read_table

#: Rules that forgive how a side or exchange is written, and clocks that are a little fast.
FORGIVING_RULES = RuleSet(forgiving_text=True, future_seconds=300)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, tables, name)


def trader_session_activity(spark: SparkSession, tables: str, *, gap_seconds: int = 60) -> DataFrame:
    """Bursts of trades per trader: a session ends where the next trade is more than the gap later.

    Algorithmic traders show as long sessions with many trades. Sessions are
    found in slices of the ordered trades and joined across them, so a trader
    with a third of all trades needs no task of its own.
    """
    silver = _table(spark, tables, "silver_trades").select("trader_id", "trade_timestamp", "quantity", "symbol")
    idle = lambda before, now: F.unix_micros(now["trade_timestamp"]) - F.unix_micros(before["trade_timestamp"]) > gap_seconds * 1_000_000
    runs = number_runs(silver, ["trade_timestamp"], idle, partition_by=["trader_id"], compare=["trade_timestamp"], name="session")
    # First per symbol, so that distinct symbols are counted over few rows.
    parts = runs.groupBy("session", "trader_id", "symbol").agg(
        F.min("trade_timestamp").alias("first"), F.max("trade_timestamp").alias("last"), F.count("*").alias("n"), F.sum("quantity").alias("quantity"))
    return parts.groupBy("session", "trader_id").agg(
        F.min("first").alias("first_trade_at"), F.max("last").alias("last_trade_at"), F.sum("n").alias("trade_count"),
        F.sum("quantity").cast("long").alias("total_quantity"), F.count("*").alias("symbols")).drop("session")


def valid_messages(bronze: DataFrame) -> DataFrame:
    """Flat valid trades of bronze with parsed event time; a message stored twice is one."""
    return drop_repeated_landings(valid_trades(flatten_bronze(bronze)))


def version_history(messages: DataFrame) -> DataFrame:
    """Every version of each trade with the time in which it held, over valid messages.

    A message starts a version if its price, quantity or event time differs from
    the message of that trade before it, so a return to old values is a new version.
    """
    changed = lambda before, now: ~(before["price"].eqNullSafe(now["price"]) & before["quantity"].eqNullSafe(now["quantity"])
                                    & before["trade_timestamp"].eqNullSafe(now["trade_timestamp"]))
    values = ["price", "quantity", "trade_timestamp"]
    runs = number_runs(messages.select("trade_id", *values, *trades.ARRIVAL_ORDER), trades.ARRIVAL_ORDER, changed,
                       partition_by=["trade_id"], compare=values, name="version")
    versions = runs.groupBy("version", "trade_id", *values).agg(F.min("kafka_timestamp").alias("valid_from"))
    # Versions are numbered through, so the next number is the trade's next version, if it is the same trade's.
    following = versions.select((F.col("version") - 1).alias("version"), F.col("trade_id").alias("_next"), F.col("valid_from").alias("_until"))
    first = versions.groupBy("trade_id").agg(F.min("version").alias("_first"))
    same = F.col("_next").eqNullSafe(F.col("trade_id"))
    return versions.join(following, "version", "left").join(first, "trade_id").select(
        "trade_id", (F.col("version") - F.col("_first") + 1).cast("int").alias("version_no"), *values, "valid_from",
        F.when(same, F.col("_until")).alias("valid_to"), (~same).alias("is_current"))


def trade_version_history(spark: SparkSession, tables: str) -> DataFrame:
    """All versions of amended trades in bronze, since silver keeps only the first one."""
    return version_history(valid_messages(_table(spark, tables, "bronze_trades")))


def trader_positions(spark: SparkSession, tables: str) -> DataFrame:
    """What each trader holds of each symbol, and the profit at the symbol's latest price.

    Trades are summed per trader and symbol before the latest prices are joined, so a hot symbol
    moves one row per trader. Money is exact in cents.
    """
    silver = _table(spark, tables, "silver_trades")
    signed = F.when(F.col("side") == "BUY", F.col("quantity")).otherwise(-F.col("quantity")).cast("long")
    held = silver.groupBy("trader_id", "symbol").agg(
        F.sum(signed).alias("net_quantity"), F.sum(cents(F.col("price")) * signed).alias("_cost"))
    latest = F.max_by(cents(F.col("price")), F.struct("trade_timestamp", *trades.ARRIVAL_ORDER, "trade_id"))
    prices = silver.groupBy("symbol").agg(latest.alias("_last"))
    return held.join(prices, "symbol").select(
        "trader_id", "symbol", "net_quantity", cents_to_amount(F.col("_cost")).alias("net_cost"), cents_to_amount(F.col("_last")).alias("last_price"),
        cents_to_amount(F.col("net_quantity") * F.col("_last") - F.col("_cost")).alias("profit"))


def quarantine_replay(spark: SparkSession, tables: str, *, old: RuleSet = SILVER_RULES, new: RuleSet = FORGIVING_RULES) -> DataFrame:
    """Messages that fail the old rules and pass the new ones, with the rules that refused them.

    ``in_silver`` tells that another message of the trade passed before, so that a replay would add nothing.
    """
    flat = flatten_bronze(_table(spark, tables, "bronze_trades")).drop("broker", "source", "version", "symbol", "ingestion_timestamp")
    judged = drop_repeated_landings(flat).withColumn("_at", parse_event_time(F.col("trade_timestamp"))).withColumns(
        {"_old": failed_reasons(F.col("_at"), old), "_new": failed_reasons(F.col("_at"), new)})
    known = judged.where("_old = ''").select("trade_id").distinct().withColumn("_known", F.lit(True))
    return judged.where("_old != '' and _new = ''").join(known, "trade_id", "left").select(
        "topic", "partition", "offset", "trade_id", "trade_timestamp", "side", "exchange", F.col("_old").alias("changed_rules"),
        F.coalesce("_known", F.lit(False)).alias("in_silver"))


def gold_restatement(spark: SparkSession, tables: str) -> DataFrame:
    """Trader windows that lose trades to lateness, with their totals without and with those trades.

    A trade is late if its window had closed by the time it arrived: the watermark
    trails the latest event time of all earlier arrivals. One ordered scan tells which are.
    """
    order = [*trades.ARRIVAL_ORDER, "trade_id"]
    silver = _table(spark, tables, "silver_trades").select(*order, "trader_id", "price", "quantity", "trade_timestamp")
    scanned = running_max_before(silver, order, "trade_timestamp", name="_latest")
    window = F.window("trade_timestamp", trades.WINDOW)
    late = F.coalesce(window["end"] <= F.col("_latest") - F.expr(f"interval {trades.WATERMARK_DELAY}"), F.lit(False))
    price, zero = cents(F.col("price")), F.lit(0)
    sums = []
    for when, rows in (("before", ~F.col("_late")), ("after", F.lit(True))):
        sums += [F.sum(F.when(rows, F.col("quantity"))).alias(f"{when}_quantity"), F.count_if(rows).alias(f"{when}_count"),
                 F.sum(F.when(rows, price)).alias(f"{when}_cents"), F.sum(F.when(rows, price * F.col("quantity"))).alias(f"{when}_value")]
    found = scanned.withColumns({"window": window, "_late": late}).groupBy("window", "trader_id").agg(*sums).where("after_count > before_count")
    return found.select(
        "window", "trader_id", *(F.coalesce(f"{w}_quantity", zero).cast("long").alias(f"{w}_quantity") for w in ("before", "after")),
        "before_count", "after_count",
        *(cents_to_amount(half_up_mean(F.col(f"{w}_cents"), F.when(F.col(f"{w}_count") > 0, F.col(f"{w}_count")))).alias(f"{w}_avg_price") for w in ("before", "after")),
        *(cents_to_amount(F.coalesce(f"{w}_value", zero)).alias(f"{w}_value") for w in ("before", "after")))


def symbol_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Trades per symbol text, and what looks wrong with it: silver takes any symbol."""
    counts = _table(spark, tables, "silver_trades").groupBy("symbol").agg(F.count("*").alias("trades"))
    listed = read_table(spark, tables, "listed_symbols").select("symbol", F.lit(True).alias("_listed")).distinct()
    problems = {"empty": F.col("symbol") == "", "blanks": F.col("symbol").rlike(r"\p{IsWhite_Space}"),
                "lower_case": F.col("symbol").rlike(r"\p{Ll}"), "unlisted": F.col("_listed").isNull()}
    return counts.join(listed, "symbol", "left").select(
        "symbol", "trades", F.concat_ws(", ", *(F.when(wrong, F.lit(name)) for name, wrong in problems.items())).alias("problems"))


def best_execution(spark: SparkSession, tables: str) -> DataFrame:
    """For each trade, the best price at which another exchange last traded its symbol, and what missing it cost.

    The cost is negative where the trade did better. Without an earlier trade elsewhere there is nothing to compare.
    """
    silver = _table(spark, tables, "silver_trades")
    shown = ["trade_id", "trader_id", "symbol", "exchange", "side", "price", "quantity"]
    order = ["trade_timestamp", *trades.ARRIVAL_ORDER, "trade_id"]
    last = latest_before(silver.select(*dict.fromkeys([*shown, *order])), order, F.struct("exchange", "price", "trade_timestamp"),
                         category="exchange", categories=trades.VALID_EXCHANGES, partition_by=["symbol"], name="_last")
    buys = F.col("side") == "BUY"
    # The least entry is the best one: a seller's prices count downwards, and equal prices go by exchange.
    ranked = F.transform(F.filter("_last", lambda t: t["exchange"] != F.col("exchange")), lambda t: F.struct(
        F.when(buys, t["price"]).otherwise(-t["price"]).alias("rank"), t["exchange"].alias("exchange"), t["price"].alias("price"), t["trade_timestamp"].alias("at")))
    best = last.withColumn("_best", F.array_min(ranked))
    worse = cents(F.col("price")) - cents(F.col("_best.price"))
    return best.select(
        *shown, F.col("_best.exchange").alias("best_exchange"), F.col("_best.price").alias("best_price"), F.col("_best.at").alias("best_traded_at"),
        cents_to_amount(F.when(buys, worse).otherwise(-worse) * F.col("quantity")).alias("cost"))
