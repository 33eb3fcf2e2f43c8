"""The whole layered pipeline as concurrently running streaming queries.

Bronze, frame quarantine, silver, quarantine and gold run side by side,
joined by their tables: each downstream query streams the files its
upstream query commits. Every query has its own checkpoint folder under
the pipeline root, so any of them can be stopped and resumed on its own.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ticklake import trades
from ticklake.session import pin_utc
from ticklake.sources.catalogue import SchemaCatalogue
from ticklake.sources.tables import FILE_FORMATS
from ticklake.sources.topic import topic_source
from ticklake.streaming.layers import LayerPaths, start_bronze, start_gold, start_silver

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Layouts of the bronze and silver tables, so downstream queries can start
# before their upstream table has its first file.
BRONZE_SCHEMA = (
    "data struct<trade_id:string,symbol:string,price:double,trader_id:string,quantity:int,"
    "trade_timestamp:string,ingestion_timestamp:string,exchange:string,side:string,broker:string,"
    "metadata:struct<source:string,version:int>>, topic string, partition int, offset bigint, "
    "kafka_timestamp timestamp, ingestion_time timestamp"
)
SILVER_SCHEMA = (
    "trade_id string, trader_id string, symbol string, price double, quantity int, trade_timestamp timestamp, "
    "ingestion_timestamp string, exchange string, side string, broker string, source string, version int, "
    "topic string, partition int, offset bigint, kafka_timestamp timestamp, ingestion_time timestamp"
)


def _declared(spark: SparkSession, paths: LayerPaths, name: str, layout: str) -> DataFrame:
    """Stream a table that may not have any rows yet."""
    schema = StructType.fromDDL(layout)
    if paths.fmt in FILE_FORMATS:
        return spark.readStream.format(paths.fmt).schema(schema).load(paths.table(name))
    spark.createDataFrame([], schema).write.format(paths.fmt).mode("append").save(paths.table(name))
    return paths.stream(spark, name)


def start_pipeline(
    spark: SparkSession,
    catalogue: SchemaCatalogue,
    root: str,
    *,
    topic_path: str | None = None,
    bootstrap: str | None = None,
    topic: str = "trades",
    max_per_trigger: int | None = None,
    trigger: dict[str, Any] | None = None,
    delay: str = trades.WATERMARK_DELAY,
    dedup: str = "exact",
    landing_dedup: str | None = None,
    rocksdb_state: bool = True,
    table_format: str = "parquet",
) -> list[StreamingQuery]:
    """Start every layer query; returns the handles (bronze, frames, silver, quarantine, gold).

    ``trigger`` defaults to a 10-second processing-time trigger; pass
    ``{"availableNow": True}`` to drain what is there and stop. Repeated
    landings are dropped for topic folders and not looked for on Kafka,
    unless ``landing_dedup`` says otherwise. With ``rocksdb_state`` new
    queries keep their state in RocksDB (on local disk, checkpointed to the
    shared folder) instead of the executor heap, which dedup state over a
    long-running topic needs. All tables are kept in ``table_format``.
    """
    pin_utc(spark)
    if rocksdb_state:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    trigger = trigger or {"processingTime": "10 seconds"}
    paths = LayerPaths(root, fmt=table_format)
    src = topic_source(spark, path=topic_path, bootstrap=bootstrap, topic=topic, max_per_trigger=max_per_trigger)
    landing = landing_dedup or ("off" if bootstrap else "global")
    queries = start_bronze(src, catalogue, paths, trigger=trigger, landing_dedup=landing)
    bronze = _declared(spark, paths, "bronze", BRONZE_SCHEMA)
    queries += start_silver(bronze, paths, trigger=trigger, delay=delay, dedup=dedup)
    silver = _declared(spark, paths, "silver", SILVER_SCHEMA)
    queries.append(start_gold(silver, paths, trigger=trigger, delay=delay))
    return queries


def run_pipeline(spark: SparkSession, catalogue: SchemaCatalogue, root: str, **kwargs: Any) -> None:
    """Start the pipeline and block until any query stops (raising its error, if any)."""
    start_pipeline(spark, catalogue, root, **kwargs)
    spark.streams.awaitAnyTermination()
