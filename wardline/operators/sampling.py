"""Seeded stratified splits and cross-validation folds with exact sizes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.draws import DEFAULT_SEED
from wardline.operators.ordering import with_random_band, with_random_rank

SPLITS = ("train", "val", "test")
# Percentage of a class assigned to each of val and test. Row counts are rounded half up.
HELD_OUT_PERCENT = 15


def stratified_split(
    df: DataFrame, label_col: str, id_col: str, seed: int = DEFAULT_SEED, limit: int = 0
) -> DataFrame:
    """Add a ``split`` column: 70% train, 15% val and 15% test within each label.

    If ``limit`` is positive, at most that many random rows per label are split and the rest are marked ``unused``.
    """
    if limit < 0:
        raise ValueError(f"limit must be 0 (no limit) or more, not {limit}")
    return with_random_band(
        df, [label_col], id_col, seed, "split", _split_from_rank(limit)
    )


def stratified_folds(
    df: DataFrame, label_col: str, id_col: str, folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split`` as in ``stratified_split``, and a 1-based round-robin ``fold`` per label for train and val rows."""
    if folds < 2:
        raise ValueError(f"at least 2 folds are needed, not {folds}")
    return (
        with_random_rank(df, [label_col], id_col, seed, "split")
        .withColumn("split", _split_from_rank(limit=0))
        .withColumn(
            "fold",
            F.expr(f"CASE WHEN split != 'test' THEN int(rank % {folds} + 1) END"),
        )
        .drop("rank", "rank_total")
    )


def _split_from_rank(limit: int) -> Column:
    sample_size = f"least(rank_total, {limit})" if limit else "rank_total"
    holdout_size = f"(({sample_size} * {HELD_OUT_PERCENT} + 50) div 100)"
    return F.expr(f"""CASE WHEN rank <= {holdout_size} THEN 'test'
                 WHEN rank <= 2 * {holdout_size} THEN 'val'
                 WHEN rank <= {sample_size} THEN 'train'
                 ELSE 'unused' END""")
