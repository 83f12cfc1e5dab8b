"""Pagination of ordered results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.operators.ordering import number_rows

DEFAULT_PAGE_SIZE = 50
MAX_PAGE_SIZE = 500

# Maximum offset + limit served by a top-k query, since every task holds its top k rows in memory.
_TOP_K_DEPTH = 10_000


def take_page(
    rows: DataFrame,
    order: Sequence[Column],
    limit: int = DEFAULT_PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return up to ``limit`` rows after skipping ``offset``, each with its 1-based ``position`` in the full result."""
    _check_page_size(limit)
    if offset < 0:
        raise ValueError(f"offset must be 0 or more, not {offset}")
    if offset + limit <= _TOP_K_DEPTH:
        top_k_df = (
            rows.orderBy(*order)
            .limit(offset + limit)
            .coalesce(1)
            .sortWithinPartitions(*order)
        )
        numbered_df = top_k_df.withColumn(
            "position", F.monotonically_increasing_id() + 1
        )
    else:
        numbered_df = number_rows(rows, order, "position").rows
    return numbered_df.where(F.col("position").between(offset + 1, offset + limit))


def paginate(
    rows: DataFrame,
    order: Sequence[Column],
    page: int | None = None,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Add ``position``, ``page`` (both 1-based) and ``total``. Return all pages unless ``page`` is given."""
    _check_page_size(page_size)
    if page is not None and page < 1:
        raise ValueError(f"pages count from 1, not {page}")
    if page is None:
        numbered_df, total = number_rows(rows, order, "position")
    else:
        numbered_df = take_page(rows, order, page_size, (page - 1) * page_size)
        total = rows.select(F.count("*")).scalar()
    return numbered_df.withColumns(
        {
            "page": F.expr(f"(position - 1) div {page_size} + 1"),
            "total": F.lit(total).cast("bigint"),
        }
    )


def _check_page_size(size: int) -> None:
    if not 1 <= size <= MAX_PAGE_SIZE:
        raise ValueError(f"a page holds 1 to {MAX_PAGE_SIZE} rows, not {size}")
