"""Streaming sinks: checkpointed table appends, change logs and previews."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Run until the data present at start is processed, then stop; backfills and tests.
AVAILABLE_NOW = {"availableNow": True}


def _with_trigger(writer, trigger: dict[str, Any] | None):
    return writer.trigger(**(trigger or AVAILABLE_NOW))


def append_to_table(
    df: DataFrame,
    path: str,
    checkpoint: str,
    *,
    name: str | None = None,
    trigger: dict[str, Any] | None = None,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Append a stream to a table folder, exactly once through its own checkpoint.

    The file sink commits each micro-batch in its metadata log, so a
    restarted query neither loses nor repeats output and readers only see
    committed files.
    """
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _with_trigger(writer, trigger).start(path)


def changelog(
    df: DataFrame,
    path: str,
    checkpoint: str,
    *,
    output_mode: str = "update",
    preview: str | None = None,
    name: str | None = None,
    trigger: dict[str, Any] | None = None,
) -> StreamingQuery:
    """Write each micro-batch's changed rows under ``path``/batch_id=N.

    Meant for update-mode results, which a file sink cannot take. A batch
    that is run again after a failure overwrites its own folder, so the log
    holds each batch once. With a folder for ``preview``, all changed rows of
    each batch are also written there as JSON lines, to be followed by eye.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        written = f"{path}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(written)
        if preview:
            # From the written rows, so the state is not computed again.
            rows = batch.sparkSession.read.schema(batch.schema).parquet(written)
            rows.write.mode("overwrite").json(f"{preview}/batch_id={batch_id}")

    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    if name:
        writer = writer.queryName(name)
    return _with_trigger(writer, trigger).start()


def show_stream(df: DataFrame, name: str, *, output_mode: str = "append", trigger: dict[str, Any] | None = None, fmt: str = "console",
                rows: int = 1000) -> StreamingQuery:
    """Print each micro-batch of a stream in full width, up to ``rows`` of them; for looking at, not for keeping.

    ``fmt="memory"`` keeps the rows in a temporary view called ``name`` instead.
    """
    writer = df.writeStream.format(fmt).queryName(name).outputMode(output_mode)
    if fmt == "console":
        writer = writer.option("truncate", "false").option("numRows", rows)
    return _with_trigger(writer, trigger).start()


def latest_per_key(changes: DataFrame, key: list[str]) -> DataFrame:
    """The last emitted row of each key from a change log (highest batch id)."""
    cols = [c for c in changes.columns if c != "batch_id"]
    last = changes.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_last"))
    return last.select(*[F.col(f"_last.{c}").alias(c) for c in cols])


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with a finite trigger, however long they take; if one fails, stop all and raise its error."""
    try:
        for q in queries:
            q.awaitTermination()
    except Exception:
        for q in queries:
            q.stop()
        raise
