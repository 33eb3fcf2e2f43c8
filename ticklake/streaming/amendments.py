"""Amended trades merged into stored tables: the current version of each trade, and the trader windows it counts in.

Silver keeps the first arrival of a trade and ignores later versions. Here each
micro-batch replaces the trades it amends and corrects their windows by the
difference, so neither table is built anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake import trades
from ticklake.operators.metrics import exact_measures, exact_sums
from ticklake.operators.records import flatten_bronze, valid_trades
from ticklake.session import pin_utc, run_folder
from ticklake.sources.parts import PartTable
from ticklake.sources.sinks import AVAILABLE_NOW, await_all
from ticklake.sources.tables import materialize, stored_bytes, stream_path, table_path

#: Stored bytes of the source for each bucket of current trades; a merge rewrites the buckets it touches.
BUCKET_BYTES = 1 << 30
MIN_BUCKETS = 8

_ORDER = [*trades.ARRIVAL_ORDER, "topic"]
_TRADE = ["trade_id", "trader_id", "price", "quantity", "trade_timestamp", *_ORDER]
_SUMS = ["total_quantity", "trade_count", "_cents", "_value_cents", "_rest", "_rest_value"]

TRADE_LAYOUT = (
    "trade_id string, trader_id string, price double, quantity int, trade_timestamp timestamp, "
    "kafka_timestamp timestamp, partition int, offset bigint, topic string")
WINDOW_LAYOUT = (
    "window struct<start: timestamp, end: timestamp>, trader_id string, total_quantity bigint, trade_count bigint, "
    "_cents decimal(38,0), _value_cents decimal(38,0), _rest double, _rest_value double")


class CurrentTrades:
    """Two stored tables: ``trades``, one row for each trade id in buckets, and ``windows``, sums per window and trader by day.

    The number of buckets is fixed when the tables are first written.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = MIN_BUCKETS):
        self.root = root
        self.trades = PartTable(spark, f"{root}/trades", TRADE_LAYOUT, "bucket")
        self.windows = PartTable(spark, f"{root}/windows", WINDOW_LAYOUT, "day")
        stored = next(iter(self.trades.index().values()), {})
        self.buckets = stored.get("buckets", buckets)

    def merge(self, messages: DataFrame, version: int) -> None:
        """Merge a batch of valid messages as ``version``, above all earlier ones.

        The latest message of a trade is its current version. A batch merged before changes
        nothing, and one that broke off between the two tables is finished.
        """
        if version in self.windows.versions():
            return
        spark, order = messages.sparkSession, F.struct(*_ORDER)
        latest = messages.groupBy("trade_id").agg(F.max_by(F.struct(*_TRADE), order).alias("_row")).select("_row.*")
        bucket = F.pmod(F.xxhash64("trade_id"), F.lit(self.buckets)).cast("string")
        latest = materialize(latest.withColumn("bucket", bucket), run_folder(spark, "amended"))
        touched = [row.bucket for row in latest.select("bucket").distinct().collect()]
        stored = self.trades.read(touched, before=version)
        both = stored.withColumn("_stored", F.lit(True)).unionByName(latest.withColumn("_stored", F.lit(False)))
        merged = both.groupBy("bucket", "trade_id").agg(
            F.max_by(F.struct(*_TRADE, "_stored"), order).alias("now"), F.max(F.when(F.col("_stored"), F.struct(*_TRADE))).alias("before"))
        merged = materialize(merged, run_folder(spark, "merged"))
        folders = self.trades.write(merged.select("now.*", "bucket").repartition("bucket"))
        self.trades.commit(version, touched, folders, {part: {"buckets": self.buckets} for part in folders})
        self._correct_windows(merged.where("not now._stored"), version)

    def _correct_windows(self, changed: DataFrame, version: int) -> None:
        """Take the replaced versions out of their windows and put the new ones into theirs."""
        window = F.window("trade_timestamp", trades.WINDOW).alias("window")
        added = changed.select("now.*").groupBy(window, "trader_id").agg(*exact_sums())
        gone = changed.where("before is not null").select("before.*").groupBy(window, "trader_id").agg(*exact_sums())
        change = added.unionByName(gone.select("window", "trader_id", *((-F.col(c)).alias(c) for c in _SUMS)))
        day = F.to_date(F.col("window.start")).cast("string")
        change = materialize(change.withColumn("day", day), run_folder(changed.sparkSession, "window-changes"))
        days = [row.day for row in change.select("day").distinct().collect()]
        sums = self.windows.read(days, before=version).unionByName(change).groupBy("day", "window", "trader_id").agg(
            *(F.sum(c).cast(self.windows.schema[c].dataType).alias(c) for c in _SUMS)).where("trade_count > 0")
        # Prices beyond exact cents that were all taken out again leave no trace.
        sums = sums.withColumns({c: F.nullif(c, F.lit(0.0)) for c in ("_rest", "_rest_value")})
        self.windows.commit(version, days, self.windows.write(sums))

    def metrics(self) -> DataFrame:
        """Trader window metrics over the current version of every trade."""
        return self.windows.read().select("window", "trader_id", *exact_measures())


def merge_amendments(bronze: DataFrame, current: CurrentTrades, checkpoint: str, *, trigger: dict | None = None):
    """Start the query that merges a bronze stream; resumed from its checkpoint, it goes on where it stopped."""
    valid = valid_trades(flatten_bronze(bronze)).select(*_TRADE)
    return valid.writeStream.option("checkpointLocation", checkpoint).foreachBatch(current.merge).trigger(**(trigger or AVAILABLE_NOW)).start()


def amendment_merge(spark: SparkSession, tables: str) -> DataFrame:
    """Trader windows in which every trade counts as last amended, kept up by a stream of bronze."""
    pin_utc(spark)
    root, source = run_folder(spark, "amendments"), table_path(tables, "bronze_trades")
    current = CurrentTrades(spark, root, max(MIN_BUCKETS, stored_bytes(spark, source) // BUCKET_BYTES + 1))
    await_all([merge_amendments(stream_path(spark, source), current, f"{root}/checkpoint")])
    return current.metrics()
