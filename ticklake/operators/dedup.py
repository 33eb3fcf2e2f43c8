"""Duplicate removal: repeated landings of a message, and copies of a trade.

Batch: the first arrival per key is a ``min_by`` aggregate, which Spark
pre-aggregates before the shuffle, so a hot key collapses map-side.

Streaming: Spark's ``dropDuplicates`` keeps whichever copy of a key it meets
first inside a micro-batch, which is not necessarily the first arrival.
``first_arrival_stream`` first reduces each micro-batch to its earliest
arrival per key, then lets ``dropDuplicates`` drop keys seen before.
"""

from __future__ import annotations

from typing import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake import trades


#: Rows that a dedup task takes in before it first drops copies.
HELD_ROWS = 200_000
#: Stored bytes of a micro-batch for each dedup task, so that its keys fit the memory of a Python worker.
BATCH_BYTES = 64 << 20


def drop_repeated_landings(df: DataFrame, key: Sequence[str] = trades.MESSAGE_KEY) -> DataFrame:
    """One row per landed message: rows equal on the message key are the same message."""
    return df.dropDuplicates(list(key))


def first_arrival(
    df: DataFrame, key: str = "trade_id", order: Sequence[str] = trades.ARRIVAL_ORDER
) -> DataFrame:
    """Batch: per ``key``, the row with the lowest ``order``.

    Rows tied on ``order`` are told apart by their other columns, so the
    choice never depends on partitioning.
    """
    cols = df.columns
    ranking = F.struct(*order, *[c for c in cols if c not in order])
    kept = df.groupBy(key).agg(F.min_by(F.struct(*cols), ranking).alias("_kept"))
    return kept.select(*[F.col(f"_kept.{c}").alias(c) for c in cols])


def _earliest(rows: pa.Table, key: str, order: list[str]) -> pa.Table:
    """The earliest row of each key; of equally early ones the first."""
    columns = list(dict.fromkeys([key, *order]))
    ranked = rows.select(columns).append_column("_row", pa.array(np.arange(len(rows))))
    by_key = pc.sort_indices(ranked, sort_keys=[(c, "ascending") for c in ranked.column_names])
    keys = ranked[key].combine_chunks().take(by_key) if len(rows) else by_key
    opens = np.ones(len(rows), bool)
    if len(rows) > 1:
        opens[1:] = pc.fill_null(pc.not_equal(keys[1:], keys[:-1]), True).to_numpy(zero_copy_only=False)
    return rows.take(pa.array(np.sort(by_key.to_numpy()[opens])))


def _combine(key: str, order: list[str]):
    """Before the shuffle: the earliest row of each key in every Arrow batch; nothing is kept between batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _earliest(pa.Table.from_batches([batch]), key, order).to_batches()

    return run


def _select(key: str, order: list[str]):
    """After the shuffle: the earliest row of each key of the partition.

    Copies are dropped whenever the rows held have doubled, so a task holds about one row for each of its keys.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, limit = [], 0, HELD_ROWS
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows > limit:
                kept = _earliest(pa.Table.from_batches(held), key, order)
                held, rows, limit = kept.to_batches(), len(kept), max(HELD_ROWS, 2 * len(kept))
        if held:
            yield from _earliest(pa.Table.from_batches(held), key, order).to_batches(max_chunksize=10_000)

    return run


def first_arrival_stream(
    df: DataFrame,
    key: str = "trade_id",
    order: Sequence[str] = trades.ARRIVAL_ORDER,
    *,
    event_time: str = "trade_timestamp",
    delay: str = trades.WATERMARK_DELAY,
    bounded: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Streaming: keep the first arrival of each ``key``; later copies are dropped.

    Two steps. Inside each micro-batch, the earliest arrival per key is kept
    (an Arrow step run before and after a hash repartition by
    key, so copies are combined before the shuffle and all survivors of a
    key meet in one task). Across micro-batches,
    Spark's stateful ``dropDuplicates`` drops keys already emitted; since a
    batch now holds one row per key, its choice is the earliest arrival.

    The watermark on ``event_time`` is declared here, once, before the
    per-batch step, so it follows every valid row; rows at or behind it are
    dropped as late by the stateful dedup. With
    ``bounded=False`` keys are remembered for the life of the query (an id is
    never emitted twice); with ``bounded=True`` a key is forgotten once the
    watermark passes its event time (``dropDuplicatesWithinWatermark``),
    which bounds state but lets a much later copy through again.

    ``partitions`` deals the per-batch step over so many tasks, the session's
    shuffle partitions unless given. A backfill reads a whole table as one
    batch and needs them in proportion to its size (one for each BATCH_BYTES);
    the state keeps its own number.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    watermarked = df.withWatermark(event_time, delay)
    # The output schema carries the watermark marker of the event-time column,
    # so the stateful dedup below still sees it after the Arrow steps. The
    # first pass combines copies inside each Arrow batch, so a hot key
    # sends at most one row per batch through the shuffle.
    combined = watermarked.mapInArrow(_combine(key, list(order)), watermarked.schema)
    local = combined.repartition(n, key).mapInArrow(_select(key, list(order)), watermarked.schema)
    if bounded:
        return local.dropDuplicatesWithinWatermark([key])
    return local.dropDuplicates([key])
