"""Persist the streaming query progress metrics that Spark already collects.

Spark retains progress for only the last 100 micro-batches of a query and loses it on restart. The
journal stores metrics for every batch, so state growth or a stalled watermark can be tracked over
weeks without scanning any tables.
"""

import json
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

from tapeworks.storage.folder import Folder

_SCHEMA = """
    stream string, load_id bigint, started_ts timestamp, duration_ms bigint, n_input_rows bigint,
    n_state_rows bigint, n_evicted_rows bigint, n_late_rows bigint, state_bytes bigint,
    watermark_ts timestamp
"""


class ProgressJournal:
    """Stores one JSON line per stream and completed micro-batch under a folder.

    Progress is written after Spark commits the batch. If the application crashes in between, that
    line is lost, so use the journal for monitoring rather than row count reconciliation.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, f"{folder}/stream_loads")

    @contextmanager
    def following(self, **queries: StreamingQuery) -> Iterator[None]:
        """Record progress for the named queries while the context is active.

        Listener events are asynchronous, so batches that finish around entry or exit are read
        directly from the queries. Other queries in the session are ignored.
        """
        listener = _ProgressListener(self._folder, queries)
        self._spark.streams.addListener(listener)
        try:
            listener.catch_up()
            yield
        finally:
            self._spark.streams.removeListener(listener)
            listener.catch_up()

    def read(self) -> DataFrame:
        """Return one row per ``stream`` and ``load_id``.

        State metrics are summed over all operators after the batch. ``n_late_rows`` counts rows
        dropped by the watermark. ``watermark_ts`` is the watermark at batch start, if any.
        If a handler reads its batch several times, ``n_input_rows`` includes every read.
        """
        return self._spark.read.json(
            [self._folder.path] if self._folder.exists() else [], _SCHEMA
        )


class _ProgressListener(StreamingQueryListener):
    def __init__(self, folder: Folder, queries: Mapping[str, StreamingQuery]) -> None:
        self._folder = folder
        self._streams = queries
        self._lock = threading.Lock()
        self._names = {str(query.runId): name for name, query in queries.items()}

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        """No-op: start events carry no metrics."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        self._note(event.progress)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        """No-op: errors propagate to the caller awaiting the query."""

    def catch_up(self) -> None:
        """Backfill the journal from each query's ``recentProgress``."""
        for query in self._streams.values():
            for progress in query.recentProgress:
                self._note(progress)

    def _note(self, progress: StreamingQueryProgress) -> None:
        name = self._names.get(str(progress.runId))
        # Idle queries also report progress, using the ID of the next batch. Skip those events.
        if name and "addBatch" in progress.durationMs:
            line = json.dumps({"stream": name, **_extract_progress_metrics(progress)})
            with self._lock:
                self._folder.settle(f"{progress.batchId:012d}-{name}.json", line + "\n")


def _extract_progress_metrics(progress: StreamingQueryProgress) -> dict:
    operators = progress.stateOperators
    return {
        "load_id": progress.batchId,
        "started_ts": progress.timestamp,
        "duration_ms": progress.batchDuration,
        "n_input_rows": progress.numInputRows,
        "n_state_rows": sum(op.numRowsTotal for op in operators),
        "n_evicted_rows": sum(op.numRowsRemoved for op in operators),
        "n_late_rows": sum(op.numRowsDroppedByWatermark for op in operators),
        "state_bytes": sum(op.memoryUsedBytes for op in operators),
        "watermark_ts": progress.eventTime.get("watermark"),
    }
