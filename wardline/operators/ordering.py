"""Distributed row numbering and running sums.

A window function shuffles all rows of a partition key, or the whole table, into one task. These operators split the
sort order into slices, process them in parallel, and offset each slice by the totals of the preceding slices.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import sql
from wardline.functions.draws import random_bits
from wardline.operators.joins import broadcast_if_small
from wardline.session import materialize, get_shuffle_partitions

SLICE = "_slice"

# Number of low bits that ``monotonically_increasing_id`` uses for the row position within a partition.
_POSITION_BITS = 33
# With 2**10 slices, each band boundary requires sorting only about 0.1% of a key's rows.
_BAND_SLICE_BITS = 10


class NumberedRows(NamedTuple):
    """Numbered rows and their total count."""

    rows: DataFrame
    total: int


class NumberedRowsWithCounts(NamedTuple):
    """Numbered rows, their total count, and the per-partition counts (``tallies``) used to number them."""

    rows: DataFrame
    total: int
    tallies: DataFrame


def range_partition(rows: DataFrame, *order: str) -> DataFrame:
    """Range-partition evenly by ``order``. In date-partitioned writes, this yields few files and splits skewed days."""
    return rows.repartitionByRange(get_shuffle_partitions(rows.sparkSession), *order)


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], name: str, after: int = 0
) -> NumberedRows:
    """Assign consecutive row numbers by a total ``order``, starting at ``after + 1``. Requires one shuffle."""
    numbered_df, total, _ = number_ranges(
        rows.repartitionByRange(*order), order, name, after
    )
    return NumberedRows(numbered_df, total)


def number_ranges(
    ranges: DataFrame,
    order: Sequence[Column | str],
    name: str,
    after: int = 0,
    only: str = "true",
    by: Sequence[str] = (),
) -> NumberedRowsWithCounts:
    """Like ``number_rows``, for rows that are already range-partitioned by ``order``.

    Transformations applied after the partitioning are not recomputed for range sampling. Rows that fail the SQL
    predicate ``only`` are kept with a null row number. The result is materialised. Numbering already counts the rows,
    so ``tallies`` also holds partial ``count`` values grouped by the ``by`` columns, saving callers an extra pass.
    """
    sorted_df = ranges.sortWithinPartitions(F.expr(only).desc(), *order)
    indexed_df = materialize(
        sorted_df.withColumn(name, F.monotonically_increasing_id())
    )
    id_col = sql.name(name)
    slice_id_sql = f"int(shiftright({id_col}, {_POSITION_BITS}))"
    counts_df = indexed_df.groupBy(
        F.expr(f"if({only}, {slice_id_sql}, NULL) AS {SLICE}"), *by
    ).count()
    counts_df = materialize(counts_df) if by else counts_df
    # Collects only one row per partition.
    sizes = dict(
        counts_df.dropna(subset=SLICE).groupBy(SLICE).agg(F.sum("count")).collect()
    )
    offsets = accumulate(
        (sizes.get(slice_id, 0) for slice_id in range(max(sizes, default=0))),
        initial=after + 1,
    )
    row_number_sql = f"get(array({sql.literals(offsets)}), {slice_id_sql}) + ({id_col} & {2**_POSITION_BITS - 1})"
    numbered_df = indexed_df.withColumn(
        name, F.expr(f"if({only}, {row_number_sql}, NULL)")
    )
    return NumberedRowsWithCounts(
        numbered_df, sum(sizes.values()), counts_df.drop(SLICE)
    )


def with_running_sums(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Column
) -> DataFrame:
    """Compute the running sum of each measure per key, following a total ``order``.

    A measure ``x`` adds the columns ``x``, the sum up to and including the current row, and ``x_total``, the sum
    for the whole key. A constant 1 yields row numbers and group sizes.
    """
    # Range bounds are sampled, so materialise the slices to keep them consistent across downstream steps.
    sliced_df = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(SLICE, F.spark_partition_id())
    )
    return _running_sums_across_slices(sliced_df, keys, order, measures)


def with_random_rank(
    rows: DataFrame, keys: Sequence[str], id_col: str, seed: int, purpose: str
) -> DataFrame:
    """Add ``rank``, a seeded random 1-based rank within each key, and ``rank_total``, the key's row count.

    The random values are uniform, so their leading bits give balanced slices without sampling or materialisation.
    """
    sliced_df = _assign_random_slices(rows, id_col, seed, purpose)
    return _running_sums_across_slices(
        sliced_df, keys, ["_draw", id_col], {"rank": F.lit(1)}
    ).drop("_draw")


def with_random_band(
    rows: DataFrame,
    keys: Sequence[str],
    id_col: str,
    seed: int,
    purpose: str,
    band: Column,
) -> DataFrame:
    """Add a column named ``purpose`` by evaluating ``band`` on ``rank`` and ``rank_total`` (see ``with_random_rank``).

    Each band must be a contiguous range of ranks, so a slice that starts and ends in the same band needs no ranking
    or shuffle. Only slices that cross a band boundary are shuffled, sorted and materialised.
    """
    pieces_df = _pieces(
        _assign_random_slices(rows, id_col, seed, purpose, _BAND_SLICE_BITS),
        keys,
        {"rank": F.lit(1)},
    )
    bands_df = materialize(
        _compute_slice_offsets(pieces_df, keys, ["rank"])
        .withColumn("rank", F.col("_before_rank") + F.col("rank"))
        .withColumn("_last", band)
        .withColumn("rank", F.col("_before_rank") + 1)
        .select(
            "_piece",
            "_before_rank",
            "rank_total",
            F.when(band == F.col("_last"), band).alias("_band"),
        )
    )
    # Flatten the key struct so that its fields count towards the broadcast size limit.
    joined_df = pieces_df.join(
        broadcast_if_small(bands_df.select("*", "_piece.*")).select(*bands_df.columns),
        "_piece",
    )
    interior_df = joined_df.where("_band IS NOT NULL").withColumn(
        purpose, F.col("_band")
    )
    rank = F.col("_before_rank") + F.row_number().over(
        Window.partitionBy("_piece").orderBy("_draw", id_col)
    )
    boundary_df = (
        joined_df.where("_band IS NULL")
        .withColumn("rank", rank)
        .withColumn(purpose, band)
    )
    temp_cols = ("_piece", "_draw", "_before_rank", "_band", "rank", "rank_total")
    return interior_df.drop(*temp_cols).union(materialize(boundary_df.drop(*temp_cols)))


def _assign_random_slices(
    rows: DataFrame, id_col: str, seed: int, purpose: str, min_bits: int = 1
) -> DataFrame:
    slice_bits = max(
        (4 * get_shuffle_partitions(rows.sparkSession)).bit_length(), min_bits
    )
    random_df = rows.withColumn("_draw", random_bits(id_col, seed, purpose))
    return random_df.withColumn(SLICE, F.shiftright("_draw", 64 - slice_bits))


def _pieces(
    sliced_df: DataFrame, keys: Sequence[str], measures: dict[str, Column]
) -> DataFrame:
    # A piece is a (key, slice) group. Using a struct makes the join null-safe and lets the join and the window
    # share one shuffle.
    return sliced_df.withColumns({"_piece": F.struct(*keys, SLICE), **measures}).drop(
        SLICE
    )


def _compute_slice_offsets(
    pieces_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum each measure per (key, slice) group, over the key's preceding slices, and over the whole key."""
    key_window = Window.partitionBy(*(F.col("_piece")[key] for key in keys))
    running_window = key_window.orderBy(F.col("_piece")[SLICE]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        pieces_df.groupBy("_piece")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "*",
            *(
                (F.sum(name).over(running_window) - F.col(name)).alias(
                    f"_before_{name}"
                )
                for name in measures
            ),
            *(F.sum(name).over(key_window).alias(f"{name}_total") for name in measures),
        )
    )


def _running_sums_across_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: dict[str, Column],
) -> DataFrame:
    pieces_df = _pieces(sliced_df, keys, measures)
    window = (
        Window.partitionBy("_piece")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        pieces_df.join(
            _compute_slice_offsets(pieces_df, keys, list(measures)).drop(*measures),
            "_piece",
        )
        .withColumns(
            {
                name: F.col(f"_before_{name}") + F.sum(name).over(window)
                for name in measures
            }
        )
        .drop("_piece", *(f"_before_{name}" for name in measures))
    )
