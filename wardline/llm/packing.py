"""Best-fit bin packing of token pieces into training sequences, pairing the large pieces first.

Pieces of equal length are interchangeable, so packing is planned on a histogram of lengths. The plan's size depends
only on the capacity, and it packs as tightly as placing every piece in the corpus individually.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.llm.frames import (
    restore_input_columns,
    alias_input_columns,
    checkpoint_and_cleanup,
    tie_breaker,
)
from wardline.session import get_shuffle_partitions

DEFAULT_CAPACITY = 2048

# Slices are hash-partitioned, so each task needs many small slices for the load to balance.
_SLICES_PER_TASK = 16


class Placement(NamedTuple):
    """Assigns equal-length ``pieces``, starting at ``first_rank``, to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    first_offset: int
    per_sequence: int


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same free space."""

    gap: int
    first: int
    sequences: int


def pack_pieces(pieces: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Add each piece's zero-based ``sequence_id`` and its ``offset`` in that sequence. Pieces are packed contiguously.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length`` columns, and is scanned twice. Pieces of equal length
    are ordered by their ids and then by a hash of their other columns, so the result is independent of row order.
    Duplicate rows and rows with null ids are each placed separately. Raises ``ValueError`` if a length is null or not
    between 1 and ``capacity``. Other columns pass through unless an output column has the same name. Empty input
    returns an empty DataFrame.
    """
    spark = pieces.sparkSession
    # To avoid skew on frequent lengths, rank within hash slices and offset by the row count of the preceding slices.
    slice_id = F.pmod(
        F.xxhash64("doc_id", "piece"),
        F.lit(_SLICES_PER_TASK * get_shuffle_partitions(spark)),
    )
    sliced = alias_input_columns(
        pieces,
        length=F.col("length"),
        slice=slice_id,
        order=F.struct("doc_id", "piece"),
    )
    sliced = sliced.withColumn("tie", tie_breaker(pieces, "doc_id", "piece", "length"))
    slice_counts = checkpoint_and_cleanup(sliced.groupBy("length", "slice").count())
    if not slice_counts.where(
        f"length IS NULL OR length NOT BETWEEN 1 AND {capacity}"
    ).isEmpty():
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    placements = plan_packing(
        dict(slice_counts.groupBy("length").agg(F.sum("count")).collect()), capacity
    )
    plan = spark.createDataFrame(
        placements, ", ".join(f"{field} long" for field in Placement._fields)
    )

    slice_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    rank = (
        F.col("before")
        + F.row_number().over(
            Window.partitionBy("length", "slice").orderBy("order", "tie")
        )
        - 1
    )
    packed = (
        sliced.join(
            slice_counts.select("length", "slice", slice_offset.alias("before")).hint(
                "merge"
            ),
            ["length", "slice"],
        )
        .withColumn("rank", rank)
        .join(F.broadcast(plan), "length")
        .where("rank >= first_rank AND rank < first_rank + pieces")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        )
        .withColumn(
            "offset",
            F.expr("first_offset + (rank - first_rank) % per_sequence * length"),
        )
    )
    return restore_input_columns(packed, pieces, ["sequence_id", "offset"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per ``sequence_id``, with their ``doc_ids``, ``lengths`` and ``ids``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    ids_expr = (
        "aggregate(parts.ids, X'', (so_far, part) -> concat(so_far, part)) AS ids"
    )
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.selectExpr(
        "sequence_id", "parts.doc_id AS doc_ids", "parts.length AS lengths", ids_expr
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan from a histogram of piece lengths.

    A sequence holds at most two pieces longer than a third of the capacity, so the longest of these is paired with
    the longest that still fits. The remaining pieces are packed best-fit decreasing.
    """
    plan = _PackingPlan(histogram, capacity)
    large_lengths = sorted(
        (length for length in histogram if 3 * length > capacity), reverse=True
    )
    for length in large_lengths:
        for paired_length in (
            other for other in large_lengths if other <= min(length, capacity - length)
        ):
            n_pairs = (
                plan.left[length] // 2
                if paired_length == length
                else min(plan.left[length], plan.left[paired_length])
            )
            if n_pairs:
                plan.offer(
                    plan.fill(plan.fill(plan.open(n_pairs), length), paired_length)
                )
        if plan.left[length]:
            plan.offer(plan.fill(plan.open(plan.left[length]), length))
    for length in sorted(histogram.keys() - large_lengths, reverse=True):
        while plan.left[length]:
            plan.best_fit(length)
    return plan.placements


class _PackingPlan:
    """Tracks unplaced pieces, sequences with free space, and the placements made so far."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.left = Counter(histogram)
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._with_room: list[_SequenceRange] = []
        self._opened = 0

    def open(self, n_sequences: int) -> _SequenceRange:
        self._opened += n_sequences
        return _SequenceRange(self._capacity, self._opened - n_sequences, n_sequences)

    def fill(
        self, seq_range: _SequenceRange, length: int, per_sequence: int = 1
    ) -> _SequenceRange:
        first_rank = self._histogram[length] - self.left[length]
        n_pieces = seq_range.sequences * per_sequence
        self.placements.append(
            Placement(
                length,
                first_rank,
                n_pieces,
                seq_range.first,
                self._capacity - seq_range.gap,
                per_sequence,
            )
        )
        self.left[length] -= n_pieces
        return seq_range._replace(gap=seq_range.gap - length * per_sequence)

    def offer(self, seq_range: _SequenceRange) -> None:
        if seq_range.gap and seq_range.sequences:
            insort(self._with_room, seq_range)

    def best_fit(self, length: int) -> None:
        """Fill the best-fitting sequences in bulk, since a sequence remains the best fit while another piece fits."""
        remaining = self.left[length]
        best_index = bisect_left(self._with_room, (length,))
        if best_index < len(self._with_room):
            seq_range = self._with_room.pop(best_index)
        else:
            seq_range = self.open(max(remaining // (self._capacity // length), 1))
        per_sequence = min(seq_range.gap // length, remaining)
        n_used = min(seq_range.sequences, remaining // per_sequence)
        self.offer(
            self.fill(seq_range._replace(sequences=n_used), length, per_sequence)
        )
        self.offer(
            _SequenceRange(
                seq_range.gap, seq_range.first + n_used, seq_range.sequences - n_used
            )
        )
