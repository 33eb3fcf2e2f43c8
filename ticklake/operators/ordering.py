"""Order-dependent scans over a whole table without a single-task window.

A window with ``orderBy`` but no ``partitionBy`` pulls every row into one
task. These operators range-partition the table on the order instead, work
inside each slice, and stitch the slices together with a table that has one
row per slice (its size is bounded by the slice count, so it is broadcast).

Both scans need the range-partitioned rows twice: once to summarise each
slice, once to finish the rows. Computing the range shuffle twice could
sample different bounds and cut different slices, so the sliced rows (with
their slice and in-slice numbers) are written once to a run table in the
shared checkpoint folder and both reads use that. Order keys should be
unique, or ties may be numbered either way.
"""

from __future__ import annotations

from typing import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake.session import run_folder
from ticklake.sources.tables import materialize

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1
# Target size of one slice, so a slice's sort fits a task whatever the table size.
SLICE_BYTES = 256 * 1024 * 1024


def _slices(df: DataFrame, slices: int | None) -> int:
    """Slice count: at least the shuffle partitions, more when the input is large.

    A range repartition with an explicit count is not split by AQE, so the
    count is sized from the bytes the plan reads: the sum of its leaf
    scans' sizes (plan-level estimates of joins can multiply sizes).
    """
    if slices:
        return slices
    base = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    try:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        size = sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))
    except Exception:
        return base
    return max(base, size // SLICE_BYTES + 1)


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    *,
    partition_by: Sequence[str] = (),
    name: str = "position",
    start: int = 1,
    slices: int | None = None,
) -> DataFrame:
    """Add ``name``: the row's rank in ``order`` (within ``partition_by`` groups), from ``start``.

    Equivalent to ``row_number()`` over the same window, but no group has
    to fit in one task: a hot group is spread over several slices.
    """
    keys = [*partition_by, *order]
    sliced = (
        df.repartitionByRange(_slices(df, slices), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = (
        materialize(sliced, run_folder(df.sparkSession, "numbering"))
        .withColumn("_slice", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK)))
    )
    group = list(partition_by)
    renamed = {g: f"_g{i}" for i, g in enumerate(group)}
    per_slice = ranged.groupBy("_slice", *[F.col(g).alias(renamed[g]) for g in group]).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    earlier = Window.partitionBy(*renamed.values()).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    per_slice = per_slice.withColumnRenamed("_slice", "_s").withColumn(
        "_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    )
    if not group:
        # One row per slice: a proven bound, so broadcast it.
        per_slice = F.broadcast(per_slice)
    cond = F.col("_slice") == F.col("_s")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(renamed[g]))
    joined = ranged.join(per_slice, cond)
    rank = F.col("_before") + (F.col("_local") - F.col("_first")) + F.lit(start)
    return joined.select(*df.columns, rank.cast("long").alias(name))


def _local_running_max(value: str, out: str):
    """Per slice: the largest earlier ``value`` (a long), carried across Arrow batches.

    The other columns pass through as Arrow data, so dates of any century do.
    """
    none = np.iinfo(np.int64).min

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = none
        for batch in batches:
            values = batch.column(value).fill_null(none).to_numpy(zero_copy_only=False)
            running = np.maximum.accumulate(np.concatenate(([carry], values)))
            before, carry = running[:-1], running[-1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(before, pa.int64(), mask=before == none)], [*batch.schema.names, out]
            )

    return run


def running_max_before(
    df: DataFrame,
    order: Sequence[str],
    value: str,
    *,
    name: str,
    slices: int | None = None,
) -> DataFrame:
    """Add ``name``: the largest timestamp ``value`` among rows strictly earlier in ``order``.

    NULL for the first row. The scan inside each slice runs in Arrow batches
    (numpy); slices are joined to the maxima of all earlier slices.
    """
    micros = "_v_micros"
    ranged = (
        df.withColumn(micros, F.unix_micros(F.col(value)))
        .repartitionByRange(_slices(df, slices), *order)
        .sortWithinPartitions(*order)
        .withColumn("_slice", F.spark_partition_id())
    )
    out_schema = T.StructType(ranged.schema.fields + [T.StructField("_local_before", T.LongType())])
    scanned = materialize(
        ranged.mapInArrow(_local_running_max(micros, "_local_before"), out_schema),
        run_folder(df.sparkSession, "running-max"),
    )
    per_slice = scanned.groupBy("_slice").agg(F.max(micros).alias("_slice_max"))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    per_slice = per_slice.select("_slice", F.max("_slice_max").over(earlier).alias("_before"))
    joined = scanned.join(F.broadcast(per_slice), "_slice")
    best = F.greatest("_local_before", "_before")
    return joined.select(*df.columns, F.timestamp_micros(best).alias(name))


def _row_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``_before``: the ``_now`` of the row before, across Arrow batches; null for a slice's first row."""
    last = None
    for batch in batches:
        now = batch.column("_now")
        if len(now):
            before = pa.concat_arrays([last if last is not None else pa.nulls(1, now.type), now.slice(0, len(now) - 1)])
            last = now.slice(len(now) - 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, before], [*batch.schema.names, "_before"])


def _count_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``_run``: how many rows up to this one start a run, across Arrow batches."""
    total = 0
    for batch in batches:
        runs = total + np.cumsum(batch.column("_starts").to_numpy(zero_copy_only=False), dtype=np.int64)
        total = int(runs[-1]) if len(runs) else total
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(runs)], [*batch.schema.names, "_run"])


def number_runs(
    df: DataFrame,
    order: Sequence[str],
    starts: Callable[[Column, Column], Column],
    *,
    partition_by: Sequence[str],
    compare: Sequence[str],
    name: str = "run",
    slices: int | None = None,
) -> DataFrame:
    """Add ``name``: the number of the run that a row belongs to; runs follow each other without gaps.

    Rows of a group (``partition_by``) are taken in ``order``. Its first row
    starts a run, and so does every row for which ``starts(before, now)`` holds,
    given the ``compare`` columns of the row before and of the row itself as
    structs. Numbers rise with the groups and, within one, with the order.

    No group has to fit in one task: runs are counted inside each slice of the
    sorted rows. Whether a slice's first row goes on with a run, and how many runs
    began before it, comes from a table with one row per slice.
    """
    keys = [*partition_by, *order]
    fields = list(dict.fromkeys([*partition_by, *compare]))
    sliced = df.repartitionByRange(_slices(df, slices), *keys).sortWithinPartitions(*keys, *compare).withColumn("_now", F.struct(*fields))
    now = sliced.schema["_now"]
    paired = sliced.mapInArrow(_row_before, T.StructType([*sliced.schema.fields, T.StructField("_before", now.dataType)]))

    def begins(before: Column, row: Column) -> Column:
        same = F.lit(True)
        for column in partition_by:
            same = same & before[column].eqNullSafe(row[column])
        return F.coalesce(~same | starts(before, row), F.lit(False))

    inside = F.col("_before").isNotNull() & begins(F.col("_before"), F.col("_now"))
    flagged = paired.withColumns({"_starts": inside.cast("int"), "_first": F.col("_before").isNull(), "_slice": F.spark_partition_id()}).drop("_before")
    counted = materialize(
        flagged.mapInArrow(_count_starts, T.StructType([*flagged.schema.fields, T.StructField("_run", T.LongType())])),
        run_folder(df.sparkSession, "runs"))
    # The last row of a slice is one with the greatest keys; compared columns break ties as they did in the sort.
    last = F.max(F.struct(*[F.col(k).alias(f"_k{i}") for i, k in enumerate([*keys, *compare])], F.col("_now").alias("_now")))["_now"]
    by_slice = Window.orderBy("_slice")
    borders = counted.groupBy("_slice").agg(F.max("_run").alias("_runs"), F.max(F.when(F.col("_first"), F.col("_now"))).alias("_head"), last.alias("_tail"))
    borders = borders.withColumn("_left", F.lag("_tail").over(by_slice)).withColumn(
        "_opens", (F.col("_left").isNull() | begins(F.col("_left"), F.col("_head"))).cast("long"))
    borders = borders.select("_slice", (F.sum(F.col("_runs") + F.col("_opens")).over(by_slice) - F.col("_runs")).alias("_offset"))
    return counted.join(F.broadcast(borders), "_slice").select(*df.columns, (F.col("_offset") + F.col("_run")).alias(name))


def latest_before(
    df: DataFrame,
    order: Sequence[str],
    value: Column,
    *,
    category: str,
    categories: Sequence[str],
    partition_by: Sequence[str],
    name: str = "latest",
    slices: int | None = None,
) -> DataFrame:
    """Add ``name``: for each of ``categories``, the ``value`` of the latest earlier row of that category.

    An as-of join of a table with itself: rows of a group (``partition_by``) are
    taken in ``order``, and the result is an array with one entry for each
    category, null where no earlier row has it. A hot group is spread over slices; each slice
    looks back inside itself first, then at what the group's earlier slices left.
    """
    keys = [*partition_by, *order]
    sliced = df.withColumn("_value", value).repartitionByRange(_slices(df, slices), *keys)
    ranged = materialize(sliced.withColumn("_slice", F.spark_partition_id()), run_folder(df.sparkSession, "latest-before"))
    places = range(len(categories))
    of = [F.when(F.col(category) == c, F.struct(F.col("_value").alias("v"))) for c in categories]
    inside = Window.partitionBy("_slice", *partition_by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    seen = ranged.withColumns({f"_in{i}": F.last(of[i], ignorenulls=True).over(inside) for i in places})
    # One row for each group of a slice, so a group has at most as many as there are slices.
    groups = [F.col(g).alias(f"_g{i}") for i, g in enumerate(partition_by)]
    ends = ranged.groupBy(F.col("_slice").alias("_s"), *groups).agg(
        *(F.max_by(of[i], F.when(of[i].isNotNull(), F.struct(*order))).alias(f"_end{i}") for i in places))
    names = [f"_g{i}" for i in range(len(groups))]
    earlier = Window.partitionBy(*names).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    left = ends.select("_s", *names, *(F.last(f"_end{i}", ignorenulls=True).over(earlier).alias(f"_left{i}") for i in places))
    same = F.col("_slice") == F.col("_s")
    for group, column in zip(names, partition_by):
        same = same & F.col(group).eqNullSafe(F.col(column))
    latest = F.array(*(F.coalesce(f"_in{i}", f"_left{i}")["v"] for i in places))
    return seen.join(left, same).select(*df.columns, latest.alias(name))
