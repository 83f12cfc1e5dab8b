"""Deduplication by logical key with a ``first_wins``, ``last_wins`` or ``error`` policy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.operators.groups import with_group_aggregates

# SQL expression per policy that selects the row to keep, given the first and last sort key of its group.
POLICIES = {
    "first_wins": "_first",
    "last_wins": "_last",
    "error": "if(_first = _last, _first, NULL)",
}


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the ``copies``, ``kept_first_wins``, ``kept_last_wins`` and ``conflict`` columns.

    ``order_by`` must uniquely identify each row within a key. Null keys are treated as equal.
    """
    sort_key = F.struct(*order_by)
    with_stats_df = with_group_aggregates(
        df,
        keys,
        order_by,
        F.count("*").alias("copies"),
        F.min(sort_key).alias("_first"),
        F.max(sort_key).alias("_last"),
    )
    return with_stats_df.withColumns(
        {
            "kept_first_wins": sort_key == F.col("_first"),
            "kept_last_wins": sort_key == F.col("_last"),
            "conflict": F.col("copies") > 1,
        }
    ).drop("_first", "_last")


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    policy: str = "first_wins",
) -> DataFrame:
    """Add a ``kept`` flag and, for rejected rows, a ``reject_reason`` that lists the key columns.

    The ``error`` policy rejects every row of a duplicated key. If a key column is missing, all rows are kept.
    """
    if policy not in POLICIES:
        raise ValueError(
            f"unknown policy {policy!r}; choose from {', '.join(POLICIES)}"
        )
    if keys and set(keys) <= set(df.columns):
        # Join on both the key and the sort key so that a hot key is spread evenly across partitions.
        key = F.struct(*keys).alias("_key")
        sort_key = F.struct(*order_by).alias("_place")
        bounds_df = df.groupBy(key).agg(
            F.min(sort_key).alias("_first"), F.max(sort_key).alias("_last")
        )
        survivors_df = bounds_df.selectExpr(
            "_key", f"{POLICIES[policy]} AS _place", "true AS kept"
        )
        joined_df = df.select("*", key, sort_key).join(
            survivors_df, ["_key", "_place"], "left"
        )
        flagged_df = joined_df.drop("_key", "_place").fillna({"kept": False})
    else:
        flagged_df = df.withColumn("kept", F.lit(True))
    return flagged_df.withColumn(
        "reject_reason", F.when(~F.col("kept"), f"duplicate_key:{'+'.join(keys)}")
    )
