"""Compaction of bronze: the small files of many micro-batches as a few large ones for each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklake import trades
from ticklake.session import pin_utc, run_folder
from ticklake.sources.parts import PartTable
from ticklake.sources.tables import read_table

ROWS_PER_FILE = 1_000_000


def _nodes(schema: T.StructType, prefix: str = "") -> list[str]:
    """Dotted paths of all fields, nested ones and the structs that hold them."""
    found = []
    for field in schema.fields:
        path = f"{prefix}`{field.name}`"
        found += [path, *(_nodes(field.dataType, path + ".") if isinstance(field.dataType, T.StructType) else [])]
    return found


def day_digests(rows: DataFrame) -> dict[str, dict]:
    """For each day (column ``day``), its rows and the sum of their hashes: equal for the same rows in any order and files.

    Hashing skips nulls, so where they are is hashed too.
    """
    content = [F.col(path) for path in _nodes(T.StructType([f for f in rows.schema.fields if f.name != "day"]))]
    row = F.xxhash64(*content, *(c.isNull() for c in content)).cast("decimal(20,0)")
    # One row for each day.
    return {r.day: {"rows": r.rows, "digest": str(r.digest)} for r in rows.groupBy("day").agg(F.count("*").alias("rows"), F.sum(row).alias("digest")).collect()}


def compact_days(bronze: DataFrame, table: PartTable, *, rows_per_file: int = ROWS_PER_FILE) -> list[str]:
    """Bring ``table`` up to date with ``bronze`` and return the days that were written.

    Days that hold the same rows as before keep their files. The others are written anew and read back; they are
    shown to readers only if no row was lost, added or changed. ``bronze`` itself is only read, so
    streams that follow it go on undisturbed.
    """
    source = bronze.withColumn("day", F.to_date("ingestion_time").cast("string"))
    wanted, stored = day_digests(source), table.index()
    kept = {day for day, known in stored.items() if wanted.get(day) == {k: known[k] for k in ("rows", "digest")}}
    changed = sorted(set(wanted) - kept)
    if kept == set(stored) and not changed:
        return []
    plan, files = [], 0
    for day in changed:
        share = -(-wanted[day]["rows"] // rows_per_file)
        plan.append((day, files, share))
        files += share
    folders = {}
    if plan:
        # One row for each day, so it is broadcast. Every file is one task's.
        places = F.broadcast(source.sparkSession.createDataFrame(plan, "day string, _first int, _files int"))
        spread = (F.col("_first") + F.pmod(F.xxhash64(*trades.MESSAGE_KEY), "_files")).cast("int")
        rows = source.join(places, "day").repartitionById(files, spread)
        folders = table.write(rows)
        if day_digests(table.load(folders.values())) != {day: wanted[day] for day in changed}:
            raise ValueError("compacted days differ from their source; the table was left as it was")
    version = max(table.versions(), default=-1) + 1
    table.commit(version, {*changed, *(set(stored) - kept)}, folders, wanted)
    return changed


def files_by_day(table: PartTable) -> DataFrame:
    """Rows and data files of each day of a compacted table."""
    by_file = table.read().withColumn("_file", F.input_file_name()).groupBy("day", "_file").agg(F.count("*").alias("rows"))
    return by_file.groupBy(F.col("day").cast("date").alias("day")).agg(F.sum("rows").alias("stored_rows"), F.count("*").alias("files"))


def bronze_compaction(spark: SparkSession, tables: str, *, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Bronze compacted into a new table by UTC day of ingestion, with its rows and files for each day."""
    pin_utc(spark)
    bronze = read_table(spark, tables, "bronze_trades")
    table = PartTable(spark, run_folder(spark, "compacted-bronze"), bronze.schema, "day")
    compact_days(bronze, table, rows_per_file=rows_per_file)
    return files_by_day(table)
