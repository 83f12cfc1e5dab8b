"""Key-based table lookups and upserts whose cost scales with the size of the change rather than the table.

Tables are bucketed by key. A batch of keys reads only its own buckets and is co-partitioned with them, so the stored
rows are never shuffled. Tables are rebucketed as they grow, which keeps the cost of accessing one key bounded.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import islice
from statistics import median_low
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.meter import RowMetrics
from wardline.session import materialize
from wardline.sources.layout import initial_bucket_count, get_partition_value
from wardline.sources.store import WRITE_PREFIX, Commit, Tables

# A table whose median sampled bucket exceeds this size is rebucketed into buckets of about a quarter of this size.
MAX_BUCKET_BYTES = 256 * 1024 * 1024

_BUCKET_SAMPLE_SIZE = 3


def bucketed_layout(tables: Tables, *keys: str) -> dict[str, Any]:
    """Return the layout options for a new table bucketed by ``keys``."""
    return {"bucketed_by": keys, "buckets": initial_bucket_count(tables.spark)}


def arrange(commit: Commit, table: str, *keys: str) -> None:
    """Ensure that an existing table is bucketed by ``keys``. Later appends keep that layout."""
    if commit.has(table) and tuple(commit.layout(table).bucketed_by) != keys:
        commit.replace(table, commit.read(table), **bucketed_layout(commit, *keys))
        rebucket_if_needed(commit, table)


def lookup(tables: Tables, table: str, **key: Any) -> DataFrame:
    """Return the rows that match a single key. If the key covers the bucketing columns, only its bucket is read."""
    schema = tables.read(table, []).schema
    key_literals = {
        name: F.lit(value).cast(schema[name].dataType) for name, value in key.items()
    }
    key_df = tables.spark.range(1, numPartitions=1).withColumns(key_literals)
    df = tables.read(table, find_folders_for_keys(tables, table, key_df, list(key)))
    for name, value in key_literals.items():
        df = df.where(F.col(name) == value)
    return df


def find_folders_for_keys(
    tables: Tables, table: str, rows: DataFrame, keys: Sequence[str]
) -> list[str]:
    """Return the table folders that may contain the keys in ``rows``. This evaluates ``rows``, so materialize it first."""
    folders = tables.folders(table)
    partition_exprs = tables.layout(table).levels(keys)
    if not folders or not partition_exprs:
        return folders
    # Collects at most one row per day and bucket.
    partition_values = set(
        map(
            tuple,
            rows.select(*(expr.cast("string") for expr in partition_exprs.values()))
            .distinct()
            .collect(),
        )
    )
    return [
        folder
        for folder in folders
        if tuple(get_partition_value(folder, name) for name in partition_exprs)
        in partition_values
    ]


def read_matching_rows(
    tables: Tables, table: str, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose keys appear in ``rows``, which should already be materialized."""
    existing_df = tables.read(table, find_folders_for_keys(tables, table, rows, keys))
    keys_df = _copartition_with_table(tables, table, rows.select(*keys), keys)
    return existing_df.join(keys_df, list(keys), "left_semi").select(
        *existing_df.columns
    )


def unseen(
    tables: Tables, table: str, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose keys are not yet in the table. Within a commit, no other writer can add them first."""
    if isinstance(tables, Commit):
        tables.rely_on(table)
    if not tables.folders(table) or not set(keys) <= set(tables.columns(table)):
        return rows
    existing_keys_df = (
        tables.read(table, find_folders_for_keys(tables, table, rows, keys))
        .select(*keys)
        .dropna()
    )
    return (
        _copartition_with_table(tables, table, rows, keys)
        .join(existing_keys_df, list(keys), "left_anti")
        .select(*rows.columns)
    )


def append_new(
    commit: Commit,
    table: str,
    rows: DataFrame,
    keys: Sequence[str],
    meter: RowMetrics | None = None,
    **layout: Any,
) -> DataFrame:
    """Append only the rows whose keys are not yet in the table, so that reruns are idempotent."""
    return commit.append(
        table, unseen(commit, table, rows, keys), meter=meter, **layout
    )


def upsert(
    commit: Commit, table: str, rows: DataFrame, keys: Sequence[str], **layout: Any
) -> DataFrame:
    """Insert ``rows``, replacing all stored rows with the same non-null keys, and return the upserted rows.

    Only the affected buckets are rewritten. A new table is bucketed by ``keys`` unless ``layout`` specifies
    otherwise, and an existing unbucketed table is bucketed first.
    """
    commit.rely_on(table)
    if not commit.has(table):
        updates_df = commit.append(
            table, rows, **(bucketed_layout(commit, *keys) | layout)
        )
    else:
        updates_df = materialize(rows)
        if updates_df.isEmpty():
            return updates_df
        if not commit.layout(table).buckets:
            arrange(commit, table, *keys)
        # A table may be bucketed by non-key columns, such as the patient. An upsert never changes those for a given key.
        folders = find_folders_for_keys(
            commit, table, updates_df, commit.layout(table).bucketed_by
        )
        copartitioned_df = _copartition_with_table(commit, table, updates_df, keys)
        unchanged_df = commit.read(table, folders).join(
            copartitioned_df.select(*keys), list(keys), "left_anti"
        )
        commit.rewrite(
            table,
            folders,
            unchanged_df.unionByName(copartitioned_df, allowMissingColumns=True),
        )
    rebucket_if_needed(commit, table)
    return updates_df


def rebucket_if_needed(commit: Commit, table: str) -> None:
    """Increase the bucket count if the median sampled bucket is too large. A single hot key does not trigger this."""
    num_buckets = commit.layout(table).buckets
    partition_folders = folders_by_partition(commit, table).values()
    if num_buckets and partition_folders:
        median_bytes = median_low(
            sum(map(commit.folder.size, folders))
            for folders in islice(partition_folders, _BUCKET_SAMPLE_SIZE)
        )
        if median_bytes > MAX_BUCKET_BYTES:
            commit.replace(
                table,
                commit.read(table),
                buckets=num_buckets * math.ceil(4 * median_bytes / MAX_BUCKET_BYTES),
            )


def folders_by_partition(tables: Tables, table: str) -> dict[str, list[str]]:
    """Group the folders that the store wrote for a table by partition (day and bucket), oldest first."""
    partition_folders = defaultdict(list)
    for folder in tables.folders(table):
        if folder.startswith(prefix := f"{tables.folder.uri}/{table}/{WRITE_PREFIX}"):
            partition_folders[folder.removeprefix(prefix).partition("/")[2]].append(
                folder
            )
    return partition_folders


def _copartition_with_table(
    tables: Tables, table: str, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Repartition ``rows`` to match the table if it is bucketed by ``keys``, so that a join shuffles only ``rows``."""
    layout = tables.layout(table)
    if list(layout.bucketed_by) != list(keys):
        return rows
    return rows.repartition(layout.buckets, *keys).hint("merge")
