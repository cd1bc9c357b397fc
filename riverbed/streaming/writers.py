"""Streaming sinks and run control.

* :func:`append_to_folder` - each micro-batch appended to a Parquet folder
  (Spark's file sink: exactly-once through its ``_spark_metadata`` log, and the
  folder can itself be read as a stream by the next stage).
* :func:`complete_to_table` - a streaming aggregate in complete mode; every
  micro-batch publishes the whole result as the next version of a
  :class:`VersionedTable`. Replaying a batch after a failure republishes the
  same result, which is harmless.
* :func:`run` - start with a trigger and wait, with a time limit, until the
  available input is processed; then stop.
"""

from __future__ import annotations

import json
import threading
from collections import defaultdict
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

from riverbed.operators.tables import VersionedTable
from riverbed.session import write_text_file


@contextmanager
def shuffle_partitions_at_start(df: DataFrame, partitions: int | None):
    """Start a stream with ``partitions`` shuffle (and state) partitions.

    A streaming query takes the number from the session when it is first
    started and keeps it in its checkpoint for ever after, so it has to be
    right at that moment. By default it is the cluster's parallelism rather
    than the session's batch-oriented setting; the session setting is put
    back as soon as the query has started (the query runs on its own copy).
    """
    spark = df.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def _trigger(writer, trigger: str | dict):
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    if isinstance(trigger, dict):
        return writer.trigger(**trigger)
    return writer.trigger(processingTime=trigger)


def append_to_folder(df: DataFrame, path: str, checkpoint: str,
                     trigger: str | dict = "availableNow", name: str | None = None,
                     partitions: int | None = None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    with shuffle_partitions_at_start(df, partitions):
        return _trigger(writer, trigger).start(path)


def complete_to_table(df: DataFrame, table: VersionedTable, checkpoint: str,
                      trigger: str | dict = "availableNow", operation: str = "STREAMING UPDATE",
                      name: str | None = None, partitions: int | None = None) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        table.publish(batch, f"{operation} {batch_id}")

    writer = (df.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    with shuffle_partitions_at_start(df, partitions):
        return _trigger(writer, trigger).start()


class BatchReports(StreamingQueryListener):
    """Hands each micro-batch's report to ``on_batch`` as the batch finishes.

    A query itself keeps only its latest reports, so counts over a whole run
    are added up here. Use it as a context around the start of a query; the
    handler sees the reports of every query of the session.
    """

    def __init__(self, spark: SparkSession, on_batch: Callable[[StreamingQueryProgress], None]):
        self.spark, self.on_batch = spark, on_batch
        self.ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def __enter__(self) -> "BatchReports":
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *_) -> None:
        self.spark.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.on_batch(event.progress)

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()

    def wait_for_last(self, query: StreamingQuery, timeout_s: float = 60) -> None:
        """Wait until all reports of a query that has stopped have been handed over."""
        if not self.ended[str(query.runId)].wait(timeout_s):
            raise TimeoutError(f"the reports of stream {query.id} did not arrive in {timeout_s}s")


def store_metrics(spark: SparkSession, name: str, folder: str) -> Callable[[StreamingQueryProgress], None]:
    """A handler that keeps the observed metrics ``name`` of each batch as a small JSON file in ``folder``.

    Files are named by batch, so a batch that is run again replaces its own counts.
    """
    def store(progress: StreamingQueryProgress) -> None:
        metrics = (progress.observedMetrics or {}).get(name)
        if metrics is not None:
            write_text_file(spark, f"{folder}/batch-{progress.batchId:012d}.json",
                            json.dumps({"batch_id": progress.batchId, **metrics.asDict()}))
    return store


def call_on_new_rows(df: DataFrame, refresh: Callable[[], None], checkpoint: str,
                     trigger: str | dict = "availableNow", partitions: int | None = None) -> StreamingQuery:
    """Call ``refresh`` once for each micro-batch of new rows; one that failed is called again."""
    writer = (df.writeStream.foreachBatch(lambda batch, batch_id: refresh())
              .option("checkpointLocation", checkpoint))
    with shuffle_partitions_at_start(df, partitions):
        return _trigger(writer, trigger).start()


def hand_over_batches(df: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                      trigger: str | dict = "availableNow", partitions: int | None = None) -> StreamingQuery:
    """Call ``handle`` with the rows and the number of each micro-batch; one that failed is handed over again."""
    writer = df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    with shuffle_partitions_at_start(df, partitions):
        return _trigger(writer, trigger).start()


def drain(query: StreamingQuery, timeout_s: float = 600) -> None:
    """Block until ``query`` has processed all input available now, within ``timeout_s``."""
    done = threading.Event()
    error: list[BaseException] = []

    def process():
        try:
            query.processAllAvailable()
        except BaseException as exc:
            error.append(exc)
        finally:
            done.set()

    threading.Thread(target=process, daemon=True).start()
    if not done.wait(timeout_s):
        raise TimeoutError(f"stream {query.name or query.id} did not catch up in {timeout_s}s")
    if error:
        raise error[0]


def wait(query: StreamingQuery, timeout_s: float = 600, stop_when_idle: bool = False) -> None:
    """Wait for ``query`` to finish; raise what it failed with.

    A query with ``availableNow``/``once`` stops by itself. For interval
    triggers, ``stop_when_idle`` waits until everything available is
    processed and then stops the query. Either way the wait is bounded.
    """
    if stop_when_idle:
        try:
            drain(query, timeout_s)
        finally:
            query.stop()
    else:
        if not query.awaitTermination(timeout_s):
            query.stop()
            raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    exc = query.exception()
    if exc is not None:
        raise exc


def run(df: DataFrame, sink, *args, timeout_s: float = 600, trigger: str | dict = "availableNow",
        **kwargs) -> int:
    """Start ``sink(df, *args, trigger=...)``, wait for it (see :func:`wait`); return the rows it read."""
    rows: dict[str, int] = defaultdict(int)

    def add(progress: StreamingQueryProgress) -> None:
        rows[str(progress.runId)] += progress.numInputRows

    with BatchReports(df.sparkSession, add) as listener:
        query = sink(df, *args, trigger=trigger, **kwargs)
        wait(query, timeout_s, stop_when_idle=trigger not in ("availableNow", "once"))
        listener.wait_for_last(query)
    return rows[str(query.runId)]
