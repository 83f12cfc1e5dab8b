"""Deterministic pseudorandom values derived from a seed and a row id.

Unlike ``rand``, the results do not depend on row order, partitioning or task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def random_bits(row_id: Column | str, seed: int, purpose: str) -> Column:
    """Return a uniform 64-bit integer. ``purpose`` salts the hash, so different purposes give independent values."""
    return F.xxhash64(F.lit(f"{seed}:{purpose}"), row_id)


def uniform(row_id: Column | str, seed: int, purpose: str) -> Column:
    """Return a uniformly distributed value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_bits(row_id, seed, purpose), 12) + 0.5) / float(
        2**52
    )


def random_choice(
    choices: Column, row_id: Column | str, seed: int, purpose: str
) -> Column:
    """Sample one element uniformly from a non-empty array."""
    return F.get(
        choices, F.pmod(random_bits(row_id, seed, purpose), F.size(choices)).cast("int")
    )
