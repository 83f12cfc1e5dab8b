"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.joins import MAX_BROADCAST_ROWS
from wardline.session import materialize, temporarily
from wardline.sources.files import Folder

# Join keys with more rows than this are salted into buckets of about this size.
ROWS_PER_SALT = 2_000
# Only the N largest keys are salted. Any other key holds less than 1/N of the rows.
MAX_SALTED_KEYS = 10_000

_BYTES_PER_TASK = 8 * 1024 * 1024
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint_and_cleanup(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and delete the upstream shuffle files.

    Wide transformations often produce few rows, so the result is coalesced based on the checkpoint's size. Spark's
    size estimate is discarded, so that it decides whether to broadcast from runtime statistics.
    """
    spark = rows.sparkSession
    with temporarily(spark, _SHUFFLE_CLEANUP_CONF):
        # The setting is read when a DataFrame is created, so create a new one.
        plan = materialize(rows.select("*"))._jdf.logicalPlan()
    size_bytes = Folder(spark, plan.rdd().getCheckpointFile().get()).size(".")
    checkpointed = DataFrame(
        spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False),
        spark,
    )
    return checkpointed.coalesce(
        max(size_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism)
    )


def salted_join(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``groups`` on ``key``, salting skewed keys with a hash of the ``salt_by`` column.

    Approximate row counts per key come from the ``members`` column of ``sizes`` if given, otherwise of ``groups``.
    """
    skewed_keys = (groups if sizes is None else sizes).where(
        F.col("members") > ROWS_PER_SALT
    )
    top_keys = skewed_keys.orderBy(F.desc("members"), key).limit(MAX_SALTED_KEYS)
    salt_counts = F.broadcast(
        top_keys.select(key, F.ceil(F.col("members") / ROWS_PER_SALT).alias("_pieces"))
    )
    n_salts = F.coalesce("_pieces", F.lit(1))
    salted = rows.join(salt_counts, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), n_salts)
    )
    replicated = groups.join(salt_counts, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        salted.drop("_pieces")
        .join(replicated.drop("_pieces"), [key, "_salt"], how)
        .drop("_salt")
    )


def broadcast_or_salted_join(
    rows: DataFrame, groups: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Broadcast the checkpointed, usually small ``groups`` to avoid a shuffle, or use ``salted_join`` if too large."""
    if groups.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(groups), key, how)
    return salted_join(rows, groups, key, salt_by, how)


def alias_input_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Add working columns and rename the input columns to positional aliases to avoid name collisions."""
    return rows.select("*", *working_cols.values()).toDF(
        *_input_column_aliases(rows), *working_cols
    )


def restore_input_columns(
    aliased: DataFrame, original: DataFrame, result_cols: Sequence[str]
) -> DataFrame:
    """Undo ``alias_input_columns``. Each of ``result_cols`` replaces the same-named input column or is appended."""
    results_by_name = {
        column.rpartition(".")[2].lower(): column for column in result_cols
    }
    alias_pairs = zip(_input_column_aliases(original), original.columns)
    restored = [
        results_by_name.pop(name.lower(), F.col(alias).alias(name))
        for alias, name in alias_pairs
    ]
    return aliased.select(*restored, *results_by_name.values())


def tie_breaker(original: DataFrame, *sort_cols: str) -> Column:
    """Break ties on ``sort_cols`` with a hash of the other input columns, as renamed by ``alias_input_columns``."""
    others = (
        alias
        for alias, name in zip(_input_column_aliases(original), original.columns)
        if name not in sort_cols
    )
    # Spark cannot hash maps and skips nulls, so cast each value to a string and hash it separately.
    return F.xxhash64(
        F.lit(0), *(F.xxhash64(F.col(name).cast("string")) for name in others)
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    aliased = alias_input_columns(rows, result=struct)
    return restore_input_columns(
        aliased,
        rows,
        [f"result.{name}" for name in aliased.schema["result"].dataType.names],
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if present."""
    updated = docs.withColumn("text", text)
    return (
        updated.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else updated
    )


def _input_column_aliases(rows: DataFrame) -> list[str]:
    return [f"_given_{index}" for index in range(len(rows.columns))]
