"""Batch jobs over the bronze and silver tables: backfills and quality reports.

Each job takes the session and the folder holding the tables, and returns a
DataFrame; nothing is collected. Rows of bronze equal on (topic, partition,
offset) are one message stored twice.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake import trades
from ticklake.functions.money import beyond_cents, cents, cents_to_amount
from ticklake.functions.times import seconds_between
from ticklake.operators.dedup import drop_repeated_landings, first_arrival
from ticklake.operators.metrics import trader_window_metrics
from ticklake.operators.ordering import running_max_before
from ticklake.operators.records import (
    flatten_bronze,
    quarantined_trades,
    rule_flags,
    valid_trades,
    with_rule_verdict,
)
from ticklake.session import pin_utc
from ticklake.sources.tables import read_table


def _bronze_flat(spark: SparkSession, tables: str) -> DataFrame:
    pin_utc(spark)
    return flatten_bronze(read_table(spark, tables, "bronze_trades"))


def _silver(spark: SparkSession, tables: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, tables, "silver_trades")


def bronze_flatten(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze records flattened to the trade layout, unvalidated, copies kept."""
    return _bronze_flat(spark, tables)


def silver_batch(flat: DataFrame) -> DataFrame:
    """Flat bronze rows to silver: valid rows, parsed event time, first arrival per trade id."""
    return first_arrival(valid_trades(flat), "trade_id", trades.ARRIVAL_ORDER)


# Columns the metrics and the first-arrival choice need; projecting to them
# before dedup lets the scan skip the rest (long broker names included).
METRIC_INPUTS = ["trade_id", "trader_id", "price", "quantity", "trade_timestamp", *trades.ARRIVAL_ORDER]


def trader_metrics_from_flat(flat: DataFrame) -> DataFrame:
    """Flat trade rows (raw event-time text, lineage) to gold: validate, first arrivals, metrics."""
    kept = first_arrival(valid_trades(flat).select(*METRIC_INPUTS), "trade_id", trades.ARRIVAL_ORDER)
    return trader_window_metrics(kept)


def trader_metrics_from_bronze(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill gold from bronze in one batch: validate, keep first arrivals, 15-minute metrics.

    Every window with trades appears; in batch nothing is late.
    """
    return trader_metrics_from_flat(_bronze_flat(spark, tables))


def silver_quarantine_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Every bronze row failing a rule, with all failed reasons (batch form)."""
    return quarantined_trades(_bronze_flat(spark, tables))


def quality_rule_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bronze rows failing each of the ten rules (copies count; a row counts under each rule)."""
    flags = rule_flags(_bronze_flat(spark, tables))
    sums = flags.agg(
        *[F.sum(F.col(f"fails_{r}").cast("long")).alias(r) for r in trades.RULE_REASONS]
    )
    stacked = ", ".join(f"{i + 1}, '{r}', `{r}`" for i, r in enumerate(trades.RULE_REASONS))
    return sums.selectExpr(
        f"stack({len(trades.RULE_REASONS)}, {stacked}) AS (rule_order, reason, failed_rows)"
    ).select(
        F.col("rule_order").cast("int"), "reason", F.coalesce(F.col("failed_rows"), F.lit(0)).cast("long").alias("failed_rows")
    )


def quarantine_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Failing bronze rows per UTC hour of arrival and failed rule."""
    flags = rule_flags(_bronze_flat(spark, tables))
    failed = F.filter(
        F.array(*[F.when(F.col(f"fails_{r}"), F.lit(r)) for r in trades.RULE_REASONS]), lambda x: x.isNotNull()
    )
    exploded = flags.select(
        F.date_trunc("hour", "kafka_timestamp").alias("hour"), F.explode(failed).alias("reason")
    )
    return exploded.groupBy("hour", "reason").agg(F.count(F.lit(1)).alias("rows"))


def quality_summary(spark: SparkSession, tables: str) -> DataFrame:
    """One-row balance of the silver step.

    input_rows = valid_rows + quarantined_rows; silver_rows is the number of
    distinct valid trade ids; discarded_copies the distinct valid messages
    that dedup drops.
    """
    judged = with_rule_verdict(_bronze_flat(spark, tables)).withColumn("_valid", F.col("dlq_reason") == "")
    # Message grain first (stored-twice rows are one message), then one aggregate.
    per_message = judged.groupBy(*trades.MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("_valid").cast("long")).alias("_valid_rows"),
        F.max(F.col("_valid").cast("int")).alias("_valid_message"),
        F.max(F.when(F.col("_valid"), F.col("trade_id"))).alias("_valid_id"),
    )
    totals = per_message.agg(
        F.sum("_rows").alias("input_rows"),
        F.count(F.lit(1)).alias("distinct_messages"),
        F.sum("_valid_rows").alias("valid_rows"),
        F.sum("_valid_message").alias("valid_messages"),
        F.count_distinct("_valid_id").alias("silver_rows"),
    )
    zero = F.lit(0)
    return totals.select(
        F.coalesce(F.col("input_rows"), zero).cast("long").alias("input_rows"),
        F.col("distinct_messages").cast("long"),
        F.coalesce(F.col("valid_rows"), zero).cast("long").alias("valid_rows"),
        (F.coalesce(F.col("input_rows"), zero) - F.coalesce(F.col("valid_rows"), zero)).cast("long").alias("quarantined_rows"),
        F.col("silver_rows").cast("long"),
        (F.coalesce(F.col("valid_messages"), zero) - F.col("silver_rows")).cast("long").alias("discarded_copies"),
    )


def _valid_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Valid bronze messages (stored-twice rows once), with parsed event time."""
    return drop_repeated_landings(valid_trades(_bronze_flat(spark, tables)))


def dedup_discards(spark: SparkSession, tables: str) -> DataFrame:
    """Valid messages that first-arrival dedup drops, beside the message it keeps.

    The kept message per trade id is a pre-aggregated ``min_by``; joining it
    back is a join on trade id whose hot keys AQE's skew handling splits.
    """
    needed = [*trades.MESSAGE_KEY, "trade_id", "kafka_timestamp", "price", "quantity", "trade_timestamp"]
    valid = drop_repeated_landings(valid_trades(_bronze_flat(spark, tables)).select(*needed))
    kept = first_arrival(valid).select(
        "trade_id",
        F.col("partition").alias("kept_partition"),
        F.col("offset").alias("kept_offset"),
        F.col("topic").alias("kept_topic"),
        F.col("price").alias("kept_price"),
        F.col("quantity").alias("kept_quantity"),
        F.col("trade_timestamp").alias("kept_time"),
    )
    others = valid.join(kept, "trade_id").where(
        ~(
            (F.col("topic") == F.col("kept_topic"))
            & (F.col("partition") == F.col("kept_partition"))
            & (F.col("offset") == F.col("kept_offset"))
        )
    )
    amended = ~(
        F.col("price").eqNullSafe(F.col("kept_price"))
        & F.col("quantity").eqNullSafe(F.col("kept_quantity"))
        & F.col("trade_timestamp").eqNullSafe(F.col("kept_time"))
    )
    return others.select(
        "topic", "partition", "offset", "trade_id", "kafka_timestamp", "kept_partition", "kept_offset",
        amended.alias("amended"),
    )


def amended_trade_report(spark: SparkSession, tables: str) -> DataFrame:
    """Trade ids whose valid messages hold two or more versions (price, quantity, event time)."""
    valid = _valid_messages(spark, tables)
    order = F.struct(*trades.ARRIVAL_ORDER)
    version = F.struct("price", "quantity", "trade_timestamp")
    per_id = valid.groupBy("trade_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(version).alias("versions"),
        F.min_by(version, order).alias("kept"),
        F.max_by(version, order).alias("last"),
    )
    return per_id.where(F.col("versions") >= 2).select(
        "trade_id",
        F.col("copies").cast("long"),
        F.col("versions").cast("long"),
        F.col("kept.price").alias("kept_price"),
        F.col("kept.quantity").alias("kept_quantity"),
        F.col("kept.trade_timestamp").alias("kept_trade_timestamp"),
        F.col("last.price").alias("last_price"),
        F.col("last.quantity").alias("last_quantity"),
        F.col("last.trade_timestamp").alias("last_trade_timestamp"),
    )


def trade_id_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Trade ids shared by valid messages naming different traders or symbols."""
    valid = _valid_messages(spark, tables)
    per_id = valid.groupBy("trade_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("trader_id").alias("traders"),
        F.count_distinct("symbol").alias("symbols"),
    )
    return per_id.where((F.col("traders") >= 2) | (F.col("symbols") >= 2)).select(
        "trade_id", F.col("messages").cast("long"), F.col("traders").cast("long"), F.col("symbols").cast("long")
    )


def gold_metrics_reference_rounding(spark: SparkSession, tables: str) -> DataFrame:
    """Gold metrics from silver with money summed as doubles and rounded to 2 places at the end."""
    return trader_window_metrics(_silver(spark, tables), money="float")


def gold_metrics_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Gold metrics from silver for every window, exact money."""
    return trader_window_metrics(_silver(spark, tables))


# Lag bands of event time behind arrival: (name, lower bound in seconds).
LAG_BANDS = [
    ("ahead", None),
    ("under_10s", 0),
    ("10s_to_2m", 10),
    ("2m_to_10m", 120),
    ("10m_to_30m", 600),
    ("over_30m", 1800),
]


def late_arrival_profile(spark: SparkSession, tables: str) -> DataFrame:
    """How far event time lags arrival in silver, in bands around the watermark."""
    silver = _silver(spark, tables)
    lag = seconds_between(F.col("kafka_timestamp"), F.col("trade_timestamp"))
    band = F.when(lag < 0, F.lit("ahead"))
    for name, low in LAG_BANDS[:0:-1]:
        band = band.when(lag >= low, F.lit(name))
    tagged = silver.select(band.alias("band"), lag.alias("lag"))
    # One partial aggregate per band, then all six bands (empty ones too).
    per_band = tagged.groupBy("band").agg(F.count(F.lit(1)).alias("trades"), F.max("lag").alias("max_lag_seconds"))
    bands = spark.createDataFrame([(n, i) for i, (n, _) in enumerate(LAG_BANDS)], "band string, _i int")
    full = bands.join(per_band, "band", "left")
    trades_n = F.coalesce(F.col("trades"), F.lit(0)).cast("long")
    # Six rows: a window over all of them is cheap.
    total = F.sum(trades_n).over(Window.partitionBy())
    return full.select(
        "_i",
        "band",
        trades_n.alias("trades"),
        F.when(total > 0, trades_n / total).otherwise(F.lit(0.0)).alias("share"),
        F.col("max_lag_seconds").cast("double"),
    ).orderBy("_i").drop("_i")


def watermark_whatif(spark: SparkSession, tables: str, delays_minutes: Sequence[int] = (1, 5, 10, 15, 30)) -> DataFrame:
    """For each candidate delay, the silver rows that would be at or behind the watermark.

    The watermark before a row is the largest event time of all earlier
    arrivals minus the delay; computed with a distributed running maximum.
    """
    silver = _silver(spark, tables).select(*trades.ARRIVAL_ORDER, "trade_id", "trade_timestamp")
    scanned = running_max_before(silver, [*trades.ARRIVAL_ORDER, "trade_id"], "trade_timestamp", name="_max_before")
    behind = scanned.select(seconds_between(F.col("_max_before"), F.col("trade_timestamp")).alias("behind"))
    aggs = [F.count(F.lit(1)).alias("_total")]
    for d in delays_minutes:
        late = F.col("behind") >= d * 60
        aggs += [F.count(F.when(late, 1)).alias(f"n_{d}"), F.max(F.when(late, F.col("behind"))).alias(f"m_{d}")]
    summary = behind.agg(*aggs)
    stacked = ", ".join(f"{d}, n_{d}, m_{d}" for d in delays_minutes)
    return summary.selectExpr(
        "_total", f"stack({len(delays_minutes)}, {stacked}) AS (delay_minutes, late_rows, max_behind_seconds)"
    ).select(
        F.col("delay_minutes").cast("int"),
        F.col("late_rows").cast("long"),
        F.when(F.col("_total") > 0, F.col("late_rows") / F.col("_total")).otherwise(F.lit(0.0)).alias("share"),
        F.col("max_behind_seconds").cast("double"),
    )


def window_emit_latency(spark: SparkSession, tables: str) -> DataFrame:
    """When, in arrival order, the 10-minute watermark first closes each 15-minute window.

    The watermark after an arrival is the largest event time so far minus
    the delay. late_rows counts a window's rows that arrive after it closed,
    which are those with the watermark before them at the window's end or past it.

    Only arrivals that raise the largest event time can close a window. They
    raise it in arrival order, so a window is closed by the first of them in
    the nearest later step of the watermark. Rows are reduced to one per window
    and one per step first, and only these are put in order.
    """
    window_us = 15 * 60 * 1_000_000
    delay_us = 10 * 60 * 1_000_000
    order = [*trades.ARRIVAL_ORDER, "trade_id"]
    silver = _silver(spark, tables).select(*order, "trade_timestamp")
    at, before = F.unix_micros("trade_timestamp"), F.unix_micros("_before")
    scanned = running_max_before(silver, order, "trade_timestamp", name="_before")
    start = at - F.pmod(at, F.lit(window_us))
    windows = scanned.groupBy((start + window_us).alias("_end")).agg(
        F.count(F.lit(1)).alias("trade_count"),
        F.count_if(before - delay_us >= start + window_us).alias("late_rows"),
    )
    mark = at - delay_us
    steps = scanned.where(before.isNull() | (at > before)).groupBy((mark - F.pmod(mark, F.lit(window_us))).alias("_end")).agg(
        F.min(F.struct(*order)).alias("_closing")
    )
    onward = Window.orderBy(F.desc("_end")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closed = windows.join(steps, "_end", "full").withColumn("_closing", F.last("_closing", ignorenulls=True).over(onward))
    return closed.where(F.col("trade_count").isNotNull()).select(
        F.struct(
            F.timestamp_micros(F.col("_end") - window_us).alias("start"), F.timestamp_micros("_end").alias("end")
        ).alias("window"),
        "trade_count",
        F.col("_closing.kafka_timestamp").alias("closed_at"),
        seconds_between(F.col("_closing.kafka_timestamp"), F.timestamp_micros("_end")).alias("lag_seconds"),
        "late_rows",
    )


def trader_daily_flow(spark: SparkSession, tables: str) -> DataFrame:
    """Per trader and UTC day of event time: trades, bought and sold quantity, net flow, traded value.

    Gold adds buys and sells alike; this report keeps them apart, so a
    trader's net position change per day (bought - sold) can be followed.
    Money is an exact cent sum. Partial aggregation absorbs hot traders.
    """
    silver = _silver(spark, tables)
    c = cents(F.col("price"))
    bought = F.when(F.col("side") == "BUY", F.col("quantity"))
    sold = F.when(F.col("side") == "SELL", F.col("quantity"))
    daily = silver.groupBy(F.to_date("trade_timestamp").alias("day"), "trader_id").agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum(bought), F.lit(0)).cast("long").alias("bought_quantity"),
        F.coalesce(F.sum(sold), F.lit(0)).cast("long").alias("sold_quantity"),
        F.sum(c * F.col("quantity")).alias("_value_cents"),
        F.sum(beyond_cents(F.col("price")) * F.col("quantity")).alias("_rest"),
    )
    return daily.select(
        "day",
        "trader_id",
        "trades",
        "bought_quantity",
        "sold_quantity",
        (F.col("bought_quantity") - F.col("sold_quantity")).alias("net_quantity"),
        (cents_to_amount(F.coalesce("_value_cents", F.lit(0))) + F.coalesce("_rest", F.lit(0.0))).alias("traded_value"),
    )
