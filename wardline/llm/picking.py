"""Filter wide rows by a table of ids while shuffling as few rows as possible."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.frames import checkpoint_and_cleanup
from wardline.operators import joins

# Maximum size of the broadcast bitmap of hashed ids: 64 MB.
MAX_BITMAP_BITS = 2**29

# The bitmap's false positive rate is 3% at the maximum bits per id and 39% at the minimum.
_MOST_BITS_PER_ID, _FEWEST_BITS_PER_ID = 32, 2
# Spark builds a bitmap in pages of this size.
_PAGE_BITS = 2**15


class RowSplit(NamedTuple):
    """Rows that match a table of ids (``listed``) and rows that do not (``others``)."""

    listed: DataFrame
    others: DataFrame


def split_by_ids(df: DataFrame, ids: DataFrame) -> RowSplit:
    """Split ``df`` into matched and unmatched rows, using all columns of ``ids`` as the join key.

    ``ids`` must be checkpointed and its first column must be an integer. Nulls never match; duplicate ids count once.

    A small id table is broadcast, avoiding a shuffle. For a larger one, a size-limited bitmap is broadcast as a
    prefilter, and only the rows that pass it are shuffled and joined. If there are too many ids for the bitmap, the
    prefilter is skipped. All three strategies return the same result.
    """
    n_ids = ids.count()
    key = F.col(ids.columns[0]).cast("long")
    if n_ids <= joins.MAX_BROADCAST_ROWS:
        return _split_by_join(df, F.broadcast(ids))
    n_bits = min(_MOST_BITS_PER_ID * n_ids, MAX_BITMAP_BITS)
    if n_bits >= _FEWEST_BITS_PER_ID * n_ids:
        flagged = _with_bitmap_hit(df, ids, key, n_bits)
    else:
        flagged = df.withColumn("_hit", F.lit(True))
    # Null ids would skew one partition. Excluding them also gives both joins identical inputs, so they share a shuffle.
    is_candidate = F.col(ids.columns[0]).isNotNull() & F.col("_hit")
    matched, unmatched = _split_by_join(
        flagged.where(is_candidate).drop("_hit"), ids.hint("merge")
    )
    return RowSplit(
        matched, unmatched.unionByName(flagged.where(~is_candidate).drop("_hit"))
    )


def _split_by_join(df: DataFrame, ids: DataFrame) -> RowSplit:
    return RowSplit(
        df.join(ids, ids.columns, "left_semi"), df.join(ids, ids.columns, "left_anti")
    )


def _with_bitmap_hit(
    df: DataFrame, ids: DataFrame, key: Column, n_bits: int
) -> DataFrame:
    """Add ``_hit``: whether the row's key hashes to a set bit in an ``n_bits``-bit bitmap of the ids."""
    bit_index = F.pmod(F.xxhash64(key), F.lit(n_bits))
    page = F.floor(bit_index / _PAGE_BITS)
    bit_offset = bit_index % _PAGE_BITS
    # Repartition by page first so each task does not have to build every page.
    paged_ids = ids.select(page.alias("_page"), bit_offset.alias("place")).repartition(
        "_page"
    )
    pages = checkpoint_and_cleanup(
        paged_ids.groupBy("_page").agg(F.bitmap_construct_agg("place").alias("_bitmap"))
    )
    byte = F.conv(
        F.hex(F.substr("_bitmap", (bit_offset / 8).cast("int") + 1, F.lit(1))), 16, 10
    ).cast("int")
    is_hit = F.getbit(F.coalesce(byte, F.lit(0)), (bit_offset % 8).cast("int")) == 1
    joined = df.withColumn("_page", page).join(F.broadcast(pages), "_page", "left")
    return joined.withColumn("_hit", is_hit).drop("_page", "_bitmap")
