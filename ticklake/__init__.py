"""ticklake: a layered trade-stream lakehouse on Spark.

Raw topic messages (framed Avro trades) flow through three layers:

* bronze: frames are checked and decoded with the writer schema named in each
  header; undecodable frames go to a frame quarantine with their raw bytes.
* silver: records are flattened, checked against ten data-quality rules,
  deduplicated by trade id (first arrival wins) under an event-time
  watermark; failures go to a quarantine table with every failed rule.
* gold: silver is aggregated per trader into 15-minute event-time windows.

Every step is a DataFrame -> DataFrame operator that works on batch and
streaming DataFrames alike; the streaming jobs wire them to checkpointed
sinks. Batch reports, producer-side contract checks and fault injection for
stress tests round it off.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
