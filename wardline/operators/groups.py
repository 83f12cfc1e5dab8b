"""Per-key operations built on partial aggregation, so that no task ever holds a whole group."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.session import get_shuffle_partitions


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, with optional per-key aggregates."""
    return _select_row_per_key(
        df, keys, F.min_by(_non_key_struct(df, keys), F.struct(*order_by)), aggregates
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, with optional per-key aggregates. Supports streaming input."""
    return _select_row_per_key(
        df, keys, F.max_by(_non_key_struct(df, keys), F.struct(*order_by)), aggregates
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], row_id_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to every row, like a window function, without shuffling a whole key to one task.

    Rows are salted by ``row_id_cols``. A group's aggregates are replicated once per distinct salt in the group, so a
    hot key is spread across all tasks while a single-row key needs only one aggregate row. Null keys form a group.
    """
    salt = F.pmod(
        F.xxhash64(*row_id_cols), F.lit(get_shuffle_partitions(df.sparkSession))
    )
    salted_df = df.withColumns({"_group": F.struct(*keys), "_salt": salt})
    agg_df = salted_df.groupBy("_group").agg(
        F.collect_set("_salt").alias("_salt"), *aggregates
    )
    return salted_df.join(
        agg_df.withColumn("_salt", F.explode("_salt")), ["_group", "_salt"]
    ).drop("_group", "_salt")


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*(column for column in df.columns if column not in keys))


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    row_selector: Column,
    aggregates: Sequence[Column],
) -> DataFrame:
    agg_df = df.groupBy(*keys).agg(row_selector.alias("_row"), *aggregates)
    return agg_df.select(
        *("_row.*" if column == "_row" else column for column in agg_df.columns)
    )
