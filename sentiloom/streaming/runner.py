"""Starting and finishing streaming queries.

Every query has its own checkpoint folder, so a restart on the same folders
resumes where the last run stopped: offsets, state and sink commits come back
from the checkpoint, and nothing is deleted.  ``available_now`` processes what
the source holds at start and stops (a bounded run); otherwise the query runs
on a processing-time trigger until stopped.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# Folders that one task writes to at the same time; rows for more of them are sorted by folder first.
OPEN_FILES = 16


@contextmanager
def _started_with(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Queries started inside have the setting ``name``; they keep it, and the session gets its own back."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def folders_side_by_side(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries started inside write partitioned output without sorting it by folder."""
    return _started_with(spark, OPEN_FILES_CONF, str(OPEN_FILES))


def state_on_disk(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries started inside keep their state in RocksDB on the executors' disks, not in memory.

    For queries whose keys are never evicted.  A query keeps the setting it was started with, and a checkpoint the store it
    was created with; other queries of the session are not affected.
    """
    return _started_with(spark, STATE_STORE_CONF, DISK_STATE)


def start(
    writer: DataStreamWriter,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
    path: str | None = None,
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start(path) if path else writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until the query stops; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
