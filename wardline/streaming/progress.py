"""Per-batch progress metrics for a store's streams: input rows, dropped late rows, state size and duration."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import UUID

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from wardline.sources.files import escape_glob
from wardline.sources.store import Store
from wardline.streaming.runner import get_checkpoint_root

_PROGRESS_FOLDER = "_progress"
_PROGRESS_SCHEMA = """
    stream string, batch bigint, started_at timestamp, duration_ms bigint, rows_read bigint, rows_dropped_late bigint,
    state_rows_updated bigint, state_rows_removed bigint, state_bytes bigint"""
# Listener events are asynchronous, so they can arrive shortly after the caller sees the query terminate.
_FINAL_PROGRESS_TIMEOUT_SECONDS = 30


class _ProgressListener(StreamingQueryListener):
    """Writes one small JSON file per batch. Runs no Spark jobs, to avoid blocking the session's other listeners."""

    def __init__(self, store: Store):
        self._folder = store.folder
        self._prefix = f"{get_checkpoint_root(store)}/"
        self._running: set[UUID] = set()
        self._changed = threading.Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if (event.name or "").startswith(self._prefix):
            with self._changed:
                self._running.add(event.runId)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if (
            not (progress.name or "").startswith(self._prefix)
            or "addBatch" not in progress.durationMs
        ):
            return
        stream_name = progress.name.removeprefix(self._prefix)
        state_operators = progress.stateOperators
        metrics = {
            "stream": stream_name,
            "batch": progress.batchId,
            "started_at": progress.timestamp,
            "duration_ms": progress.batchDuration,
            "rows_read": progress.numInputRows,
            "rows_dropped_late": sum(
                op.numRowsDroppedByWatermark for op in state_operators
            ),
            "state_rows_updated": sum(op.numRowsUpdated for op in state_operators),
            "state_rows_removed": sum(op.numRowsRemoved for op in state_operators),
            "state_bytes": sum(op.memoryUsedBytes for op in state_operators),
        }
        self._folder.write_json(
            f"{_PROGRESS_FOLDER}/{stream_name}/{progress.batchId:012d}.json",
            metrics,
            replace=True,
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._running.discard(event.runId)
            self._changed.notify_all()

    def await_last_reports(self) -> None:
        with self._changed:
            self._changed.wait_for(
                lambda: not self._running, _FINAL_PROGRESS_TIMEOUT_SECONDS
            )


@contextmanager
def recording_progress(store: Store) -> Iterator[None]:
    """Record batch progress for the store's streams that run in its Spark session while the context is active."""
    listener = _ProgressListener(store)
    store.spark.streams.addListener(listener)
    try:
        yield
        listener.await_last_reports()
    finally:
        store.spark.streams.removeListener(listener)


def read_progress(store: Store) -> DataFrame:
    """Return one row per recorded ``stream`` and ``batch``. A batch replayed after a restart appears only once."""
    if not store.folder.exists(_PROGRESS_FOLDER):
        return store.spark.createDataFrame([], _PROGRESS_SCHEMA)
    return store.spark.read.json(
        f"{escape_glob(store.folder.uri)}/{_PROGRESS_FOLDER}/*",
        _PROGRESS_SCHEMA,
        multiLine=True,
    )
