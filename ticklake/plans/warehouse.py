"""Silver trades as a star schema: dimensions with lasting surrogate keys, and one fact row per trade."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.functions.money import cents, cents_to_amount
from ticklake.operators.ordering import number_rows
from ticklake.session import pin_utc, run_folder
from ticklake.sources.tables import exists, read_table

#: Key of the member that stands for no or an unlisted text.
UNKNOWN_KEY = -1

FACT_COLUMNS = ["trade_id", "trade_date", "trader_key", "symbol_key", "broker_key", "side", "exchange", "quantity", "trade_value"]


def broker_name(broker: Column) -> Column:
    """A broker without the spaces around its name; null if nothing is left."""
    return F.nullif(F.trim(broker), F.lit(""))


class StarSchema:
    """The tables ``trader``, ``symbol``, ``broker`` and ``trade`` under one folder, loaded by one job at a time.

    A load only appends: members and trades that are stored keep their rows and keys.
    Each step adds what its table lacks, so a load that broke off is finished by running it again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{table}")

    def _append(self, table: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(f"{self.root}/{table}")

    def add_members(self, dimension: str, members: DataFrame, *, with_unknown: bool) -> None:
        """Give each text of ``members`` (one column) that the dimension lacks the next free key."""
        column = members.columns[0]
        if not exists(self.spark, f"{self.root}/{dimension}"):
            unknown = [(UNKNOWN_KEY, None)] if with_unknown else []
            self._append(dimension, self.spark.createDataFrame(unknown, f"{dimension}_key bigint, {column} string").coalesce(1))
        stored = self.read(dimension)
        last = stored.agg(F.max(f"{dimension}_key")).first()[0] or 0
        new = members.where(F.col(column).isNotNull()).distinct().join(stored, column, "left_anti")
        numbered = number_rows(new, [column], name=f"{dimension}_key", start=max(last, 0) + 1)
        self._append(dimension, numbered.select(f"{dimension}_key", column))

    def add_trades(self, silver: DataFrame) -> None:
        """Add a fact for every trade that has none; trade ids are unique in silver."""
        facts = silver.select(
            "trade_id", "trader_id", "symbol", broker_name(F.col("broker")).alias("broker"), F.to_date("trade_timestamp").alias("trade_date"),
            "side", "exchange", "quantity", cents_to_amount(cents(F.col("price")) * F.col("quantity")).alias("trade_value"))
        if exists(self.spark, f"{self.root}/trade"):
            facts = facts.join(self.read("trade").select("trade_id"), "trade_id", "left_anti")
        for dimension, column in (("trader", "trader_id"), ("symbol", "symbol"), ("broker", "broker")):
            facts = facts.join(self.read(dimension), column, "left")
        keys = {k: F.coalesce(k, F.lit(UNKNOWN_KEY)).cast("long") for k in ("trader_key", "symbol_key", "broker_key")}
        self._append("trade", facts.withColumns(keys).select(*FACT_COLUMNS))

    def check(self) -> None:
        """Raise an error if a fact has a key that its dimension lacks."""
        for dimension in ("trader", "symbol", "broker"):
            key = f"{dimension}_key"
            lost = self.read("trade").select(key).distinct().join(self.read(dimension), key, "left_anti").count()
            if lost:
                raise ValueError(f"{lost} values of {key} in the fact table have no member in dimension {dimension}")

    def load(self, silver: DataFrame, listed: DataFrame) -> DataFrame:
        """Add new members, then new trades, and return the fact table."""
        self.add_members("trader", silver.select("trader_id"), with_unknown=False)
        self.add_members("symbol", listed.select("symbol"), with_unknown=True)
        self.add_members("broker", silver.select(broker_name(F.col("broker")).alias("broker")), with_unknown=True)
        self.add_trades(silver)
        self.check()
        return self.read("trade")


def trade_star_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Silver loaded into a new star schema; returns its fact table."""
    pin_utc(spark)
    star = StarSchema(spark, run_folder(spark, "star-schema"))
    return star.load(read_table(spark, tables, "silver_trades"), read_table(spark, tables, "listed_symbols"))
