"""Table maintenance: retention, row deletion and compaction."""

from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import clock
from wardline.sources import keyed
from wardline.sources.layout import DAY, get_partition_value
from wardline.sources.store import (
    WRITE_PREFIX,
    Commit,
    ConcurrentCommitError,
    Store,
    Tables,
)

# Number of consecutive small folders in a day or bucket that triggers compaction.
FOLDERS_PER_MERGE = 32
SMALL_FOLDER_BYTES = 128 * 1024 * 1024


def read_between(
    tables: Tables, table: str, since: datetime | None, until: datetime | None
) -> DataFrame:
    """Read a half-open time range from a date-partitioned table, pruning partitions outside the range."""
    before = _folders_before_day(tables, table, since)
    after = _folders_after_day(tables, table, until)
    folders = [
        folder
        for folder in tables.folders(table)
        if folder not in before and folder not in after
    ]
    return tables.read(table, folders).where(
        clock.in_half_open_range(F.col(tables.layout(table).dated_by), since, until)
    )


def expire(commit: Commit, table: str, timestamp_col: str, cutoff: datetime) -> None:
    """Delete rows whose ``timestamp_col`` is before ``cutoff``.

    Fully expired partitions are dropped without being read, and only the cutoff day is rewritten. A table that is
    not yet partitioned by day is permanently converted to that layout.
    """
    is_expired = (F.col(timestamp_col) < F.lit(cutoff)).eqNullSafe(True)
    if commit.layout(table).dated_by != timestamp_col:
        commit.replace(
            table, commit.read(table).where(~is_expired), dated_by=timestamp_col
        )
        return
    commit.rewrite(table, _folders_before_day(commit, table, cutoff))
    boundary_folders = sorted(
        set(commit.folders(table)) - _folders_after_day(commit, table, cutoff)
    )
    df = commit.read(table, boundary_folders)
    if not df.where(is_expired).isEmpty():
        commit.rewrite(table, boundary_folders, df.where(~is_expired))


def find_matching_folders(
    tables: Tables,
    table: str,
    filter_fn: Callable[[DataFrame], DataFrame],
    columns: Sequence[str] = ("*",),
) -> list[str]:
    """Return the folders with rows that pass ``filter_fn``, which gets ``columns`` and must preserve ``_origin``."""
    depth = len(tables.layout(table).levels(tables.columns(table)))
    # Cloned data lives outside the store's own folders, so its origin is an empty string.
    origin = F.regexp_extract(
        F.input_file_name(), f".*/{WRITE_PREFIX}([^/]+{'/[^/]+' * depth})/", 1
    )
    # Collects at most one row per folder.
    origins = (
        filter_fn(tables.read(table).select(*columns, origin.alias("_origin")))
        .select("_origin")
        .distinct()
        .collect()
    )
    matched = {row[0] for row in origins}
    return [
        folder
        for folder in tables.folders(table)
        if folder.partition(f"/{WRITE_PREFIX}")[2] in matched
    ]


def delete(commit: Commit, table: str, condition: Column) -> None:
    """Delete rows matching ``condition``, rewriting only the affected folders."""
    commit.rely_on(table)
    if folders := find_matching_folders(commit, table, lambda df: df.where(condition)):
        commit.rewrite(
            table,
            folders,
            commit.read(table, folders).where(~condition.eqNullSafe(True)),
        )


def compact(commit: Commit, table: str) -> None:
    """Compact an entire table that has been fragmented by many small commits."""
    _compact_folders(commit, table, commit.folders(table))


def compact_small_folders(store: Store, tables: Iterable[str]) -> None:
    """Compact the small folders written by a stream, skipping those that have reached ``SMALL_FOLDER_BYTES``.

    This bounds the cost of each call however long the stream has run. Compaction is abandoned on a commit conflict.
    """
    with suppress(ConcurrentCommitError), store.commit() as commit:
        for table in tables:
            latest = (
                folders[-FOLDERS_PER_MERGE:]
                for folders in keyed.folders_by_partition(commit, table).values()
            )
            to_compact = [
                folder
                for folders in latest
                if len(folders) == FOLDERS_PER_MERGE
                and all(
                    store.folder.size(folder) < SMALL_FOLDER_BYTES for folder in folders
                )
                for folder in folders
            ]
            if to_compact:
                _compact_folders(commit, table, to_compact)


def find_unreferenced_folders(store: Store) -> list[str]:
    """Return superseded or uncommitted folders. They are safe to delete while no job is running."""
    referenced = {folder for table in store.tables() for folder in store.folders(table)}
    ancestors = {
        folder.rsplit("/", depth)[0] for folder in referenced for depth in (1, 2)
    }
    unreferenced = []
    for depth in range(3):
        folders = store.folder.subfolders(f"*/{WRITE_PREFIX}*" + "/*=*" * depth)
        candidates = (
            folder
            for folder in folders
            if not depth or folder.rpartition("/")[0] in ancestors
        )
        unreferenced += [
            folder
            for folder in candidates
            if folder not in referenced and folder not in ancestors
        ]
    return sorted(unreferenced)


def _compact_folders(commit: Commit, table: str, folders: list[str]) -> None:
    layout = commit.layout(table)
    df = commit.read(table, folders)
    rebalanced = (
        layout.gather(df)
        if layout.levels(df.columns)
        else df.hint("rebalance", *layout.partition_by)
    )
    commit.rewrite(table, folders, rebalanced)
    keyed.rebucket_if_needed(commit, table)


def _folders_before_day(
    tables: Tables, table: str, cutoff: datetime | None
) -> set[str]:
    return {
        folder
        for folder in tables.folders(table)
        if cutoff and _folder_day_key(folder) < _format_utc_day(cutoff)
    }


def _folders_after_day(tables: Tables, table: str, cutoff: datetime | None) -> set[str]:
    return {
        folder
        for folder in tables.folders(table)
        if cutoff and _folder_day_key(folder) > _format_utc_day(cutoff)
    }


def _format_utc_day(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).date().isoformat()


def _folder_day_key(folder: str) -> str:
    """Return a chronological sort key for a folder's day. Years after 9999 (prefixed ``+``) sort last, like nulls."""
    return get_partition_value(folder, DAY).replace("+", "~")
