"""Named tables in a folder, read as batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``: a Parquet file or a folder of them."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of a named table."""
    return spark.read.parquet(table_path(folder, name))


def file_system(spark: SparkSession, path: str):
    """(file system, path) as Hadoop objects, for listing and renaming wherever the path lies."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return fs.getFileStatus(hpath).isFile()


#: Formats whose tables are plain files; any other one (such as delta) keeps its own schema and versions.
FILE_FORMATS = ("parquet", "orc", "json", "csv", "avro")


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files of a table."""
    fs, hpath = file_system(spark, path)
    return fs.getContentSummary(hpath).getLength()


def stream_path(spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Stream a table: its existing rows first, then all that are added later.

    The schema is taken from the table as it is now. A table stored as one
    file is streamed from its folder with a file-name filter, since a
    stream source must watch a folder.
    """
    reader = spark.readStream.format(fmt)
    if fmt in FILE_FORMATS:
        reader = reader.schema(spark.read.format(fmt).load(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt in FILE_FORMATS and _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def stream_table(
    spark: SparkSession, folder: str, name: str, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a named table of ``folder``."""
    return stream_path(spark, table_path(folder, name), max_files_per_trigger=max_files_per_trigger)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and read it back.

    Used where a result feeds several outputs (computed once, not per
    output) and to cut long lineage, which also keeps the optimizer's work
    small. ``path`` should be a fresh folder on shared storage.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
