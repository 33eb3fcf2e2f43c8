"""Session settings and run folders shared by every job."""

from __future__ import annotations

import functools
import tempfile
import uuid
from contextlib import contextmanager
from typing import Iterator

from pyspark.sql import SparkSession

from ticklake.sources.tables import stored_bytes, table_path


def pin_utc(spark: SparkSession) -> None:
    """Read and print all times as UTC.

    Event times arrive as ISO text without an offset and are defined as UTC;
    day and hour buckets must not move with the session's zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Streaming state, checkpoints and intermediate tables must live where
    every executor and a restarted driver can reach them, so this is read
    from ``spark.checkpoint.dir`` (or the context's checkpoint folder) and
    never invented here.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set: name a shared folder for "
                "checkpoints and run tables"
            )
        # A single-machine session: its own disk is the shared storage.
        root = tempfile.mkdtemp(prefix="ticklake-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables and checkpoints.

    Each call gets its own folder, so reruns never mix outputs or
    checkpoints. Nothing is deleted: a run folder is the run's record.
    """
    return f"{shared_root(spark)}/ticklake-runs/{label}-{uuid.uuid4().hex[:12]}"


#: Stored bytes of a streamed table for each shuffle and state partition of a replay: some 200,000 trades.
PARTITION_BYTES = 8 << 20

#: Writes checkpoint files without asking the shell for links and permissions, which local and mounted folders otherwise cost.
_PLAIN_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def partitions_for(spark: SparkSession, *paths: str) -> int:
    """Partitions that hold the largest of the stored tables in tasks of bounded size."""
    return max(stored_bytes(spark, path) for path in paths) // PARTITION_BYTES + 1


@contextmanager
def replay_settings(spark: SparkSession, partitions: int, *, many_batches: bool = False) -> Iterator[None]:
    """Run replays and restarts with as many shuffle and state partitions as their tables need.

    A streaming query fixes its number of state partitions when it first
    starts and pays for a task and a state file of each one in every
    micro-batch, however few rows that holds. With ``many_batches``
    checkpoint files are also written in the quicker way, unless the session
    names its own; it is meant for runs in a fresh folder that nobody else
    writes. The session's settings are restored afterwards.
    """
    wanted = {"spark.sql.shuffle.partitions": str(partitions)}
    manager = "spark.sql.streaming.checkpointFileManagerClass"
    if many_batches and spark.conf.get(manager, None) is None:
        wanted[manager] = _PLAIN_FILES
    old = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in old.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def replay_job(*inputs: str, many_batches: bool = False):
    """Run a job inside ``replay_settings`` for the tables it streams."""

    def wrap(fn):
        @functools.wraps(fn)
        def run(spark: SparkSession, tables: str, *args, **kwargs):
            with replay_settings(spark, partitions_for(spark, *(table_path(tables, name) for name in inputs)), many_batches=many_batches):
                return fn(spark, tables, *args, **kwargs)

        return run

    return wrap
