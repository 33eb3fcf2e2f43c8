"""Progress records of streaming queries, kept in a table.

A query holds only its latest reports, and a session forgets them when it ends.
The listeners here keep what a run needs: every record in a table, or a sum.
"""

from __future__ import annotations

import threading
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

#: Names under which queries count rows where they read and where they write.
ROWS_READ, ROWS_WRITTEN = "rows_read", "rows_written"

_RECORD = ("query_name string, query_id string, run_id string, batch_id long, at string, input_rows long, "
           "written_rows long, record string")


def counted(df: DataFrame, name: str) -> DataFrame:
    """``df`` with its rows counted in each progress record.

    Spark's own input count leaves out what pushed filters skip, and file sinks report no output count.
    """
    return df.observe(name, F.count(F.lit(1)).alias("rows"))


class QueryListener(StreamingQueryListener):
    """Knows which queries have ended, so that none of their reports is missed."""

    def __init__(self) -> None:
        self.terminated: set[str] = set()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.terminated.add(str(event.runId))

    def wait_for(self, queries: list[StreamingQuery], grace_s: float = 300.0) -> None:
        """Block until the termination of each ended query has been delivered; raise if it does not arrive.

        Events arrive in order, so by then all of a query's progress is counted.
        """
        deadline = time.monotonic() + grace_s
        while missing := {str(q.runId) for q in queries} - self.terminated:
            if time.monotonic() > deadline:
                raise TimeoutError(f"no termination event of {sorted(missing)}: progress would be incomplete")
            time.sleep(0.05)


class LateRowCounter(QueryListener):
    """Adds up, per query id, the rows stateful operators dropped behind the watermark."""

    def __init__(self) -> None:
        super().__init__()
        self.dropped: dict[str, int] = {}

    def onQueryProgress(self, event) -> None:
        p = event.progress
        late = sum(int(op.numRowsDroppedByWatermark) for op in p.stateOperators)
        self.dropped[str(p.id)] = self.dropped.get(str(p.id), 0) + late


class ProgressTable(QueryListener):
    """Appends every progress record of named queries to a table.

    Records are written ``batch`` at a time and when a query ends, so that a
    long-running pipeline does not leave a small file for each trigger.
    """

    def __init__(self, spark: SparkSession, path: str, *, fmt: str = "parquet", batch: int = 500) -> None:
        super().__init__()
        self._spark, self.path, self._fmt, self._batch = spark, path, fmt, batch
        self._held: list[tuple] = []
        self._lock = threading.Lock()

    def onQueryProgress(self, event) -> None:
        p = event.progress
        if not p.name:
            return
        rows = {name: metrics["rows"] for name, metrics in p.observedMetrics.items() if name in (ROWS_READ, ROWS_WRITTEN)}
        with self._lock:
            self._held.append((p.name, str(p.id), str(p.runId), p.batchId, p.timestamp, rows.get(ROWS_READ, p.numInputRows), rows.get(ROWS_WRITTEN), p.json))
        if len(self._held) >= self._batch:
            self.flush()

    def onQueryTerminated(self, event) -> None:
        self.flush()
        super().onQueryTerminated(event)

    def flush(self) -> None:
        with self._lock:
            held, self._held = self._held, []
        if held:
            self._spark.createDataFrame(held, _RECORD).coalesce(1).write.format(self._fmt).mode("append").save(self.path)


def rows_by_query(records: DataFrame) -> DataFrame:
    """(query_name, input_rows, written_rows) over whole runs; a batch reported again, after a restart or while idle, counts once."""
    batches = records.groupBy("query_name", "query_id", "batch_id").agg(
        F.max("input_rows").alias("input_rows"), F.max("written_rows").alias("written_rows"))
    return batches.groupBy("query_name").agg(
        F.sum("input_rows").alias("input_rows"), F.coalesce(F.sum("written_rows"), F.lit(0)).alias("written_rows"))
