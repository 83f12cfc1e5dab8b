"""Shared helpers and defaults for plans."""

import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardline.ml.registry import Registry
from wardline.session import new_work_folder, temporarily
from wardline.sources.files import Folder
from wardline.sources.store import Store
from wardline.sources.tables import read_table, stream_table
from wardline.streaming.backlog import stream_in_order
from wardline.streaming.runner import get_backlog_settings

# Default as-of timestamp for time-dependent plans, fixed so that results are reproducible.
AS_OF = datetime(2026, 5, 1, tzinfo=UTC)
# Default start of the time range for searches.
SEARCH_SINCE = datetime(2026, 2, 1, tzinfo=UTC)

log = logging.getLogger(__name__)


def open_or_create_store(
    spark: SparkSession, data_dir: str, *seed_tables: str, at: str | None = None
) -> Store:
    """Open the store at path ``at``, or create a new one. Clone any missing ``seed_tables`` from ``data_dir``."""
    store = Store(spark, at or new_work_folder(spark, "store"))
    log.info("writing to %s", store.folder.uri)
    if missing_tables := [table for table in seed_tables if not store.has(table)]:
        source_uri = Folder(spark, data_dir).uri
        with store.commit() as commit:
            for table in missing_tables:
                commit.clone(
                    table,
                    f"{source_uri}/{table}.parquet",
                    read_table(spark, data_dir, table).schema,
                )
    return store


def open_or_create_registry(spark: SparkSession, at: str | None = None) -> Registry:
    """Open the model registry at path ``at``, or create an empty one."""
    return Registry(spark, at or new_work_folder(spark, "models"))


def run_available_now(
    job: Callable[..., StreamingQuery],
    store: Store,
    data_dir: str,
    *tables: str,
    **options: Any,
) -> Store:
    """Run a streaming job over all data currently in ``tables``, wait for it to finish, and return its store."""
    streams = [stream_table(store.spark, data_dir, table) for table in tables]
    return _run_streaming_job(
        partial(job, store, *streams, **options), store, data_dir, tables
    )


def run_available_now_ordered(
    job: Callable[..., StreamingQuery],
    store: Store,
    data_dir: str,
    table: str,
    sort_cols: Sequence[str],
    **options: Any,
) -> Store:
    """Like ``run_available_now``, for watermarked jobs. Pre-sorts the table into the store on the first run only."""
    stream_df = stream_in_order(
        store, f"{table}_backlog", read_table(store.spark, data_dir, table), *sort_cols
    )
    return _run_streaming_job(
        partial(job, store, stream_df, **options), store, data_dir, [table]
    )


def _run_streaming_job(
    job: Callable[..., StreamingQuery],
    store: Store,
    data_dir: str,
    tables: Sequence[str],
) -> Store:
    backlog_size = sum(
        Folder(store.spark, data_dir).size(f"{table}.parquet") for table in tables
    )
    with temporarily(store.spark, get_backlog_settings(store.spark, backlog_size)):
        query = job(every=None)
    query.awaitTermination()
    return store
