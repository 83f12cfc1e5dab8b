"""Many-to-one joins that are robust to skewed join keys."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import sql
from wardline.session import get_shuffle_partitions

# Broadcast thresholds for a narrow DataFrame: row count and total bytes in string and binary columns.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_TEXT_BYTES = 64 * 1024 * 1024

# The minimum support that Spark's ``freqItems`` accepts.
_MIN_SUPPORT = 1e-4
# Salt buckets are hash-partitioned, so each must be much smaller than a partition for the load to even out.
_SALT_BUCKETS_PER_TASK = 16
_TEXT_TYPES = ("string", "binary")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a narrow, materialised DataFrame with a flat schema is within both broadcast thresholds."""
    lengths = [
        f"ifnull(octet_length({sql.name(name)}), 0)"
        for name, dtype in df.dtypes
        if dtype in _TEXT_TYPES
    ]
    row_count, text_bytes = df.selectExpr(
        "count(1)", f"ifnull(sum({' + '.join(['0L', *lengths])}), 0)"
    ).first()
    return row_count <= MAX_BROADCAST_ROWS and text_bytes <= MAX_BROADCAST_TEXT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a narrow, materialised DataFrame if it is small enough, to avoid shuffling the wide side of a join.

    Otherwise, hint a sort-merge join, which gives the same result.
    """
    return F.broadcast(df) if is_broadcastable(df) else df.hint("merge")


def find_hot_keys(rows: DataFrame, key: str) -> dict[str, int]:
    """Return the number of salt buckets for each key with more than half the rows of an average partition.

    A fixed-size sketch finds at most 10,000 candidates, and a second pass over the key column counts them.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    keys_df = rows.select(key).dropna()
    support = max(0.5 / num_partitions, _MIN_SUPPORT)
    candidates = sql.literals(keys_df.freqItems([key], support).first()[0]) or "NULL"
    counts = dict(
        keys_df.groupBy(F.expr(f"if({key} IN ({candidates}), {key}, NULL)"))
        .count()
        .collect()
    )
    total = sum(counts.values())
    return {
        value: math.ceil(_SALT_BUCKETS_PER_TASK * num_partitions * count / total)
        for value, count in counts.items()
        if value is not None and count > support * total
    }


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    row_id_cols: Sequence[str],
    how: str = "inner",
    hot: Mapping[str, int] | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has one row per key. ``how`` is inner, left, left_semi or left_anti.

    Rows with a hot key (see ``find_hot_keys``) are salted by ``row_id_cols``, and the key's lookup row is replicated
    to each salt bucket. The choice of hot keys affects only partition balance, never the result.
    """
    num_buckets = f"coalesce({sql.lookup(find_hot_keys(rows, key) if hot is None else hot, key)}, 1)"
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*row_id_cols), F.expr(num_buckets)).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {num_buckets} - 1))")
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
