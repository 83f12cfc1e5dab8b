"""Ragged NumPy arrays, in which tasks work on a whole batch of texts at once."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task's working arrays are some tens of times the size of the text that it holds at once.
BATCH_BYTES = 1024 * 1024
BATCH_ROWS = 4096


class Ragged(NamedTuple):
    """Rows of different lengths: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def take(self, rows: np.ndarray) -> "Ragged":
        """The given rows, in the given order."""
        positions = ragged_ranges(
            self.bounds[rows], self.bounds[1:][rows] - self.bounds[rows]
        )
        return Ragged(self.values[positions.values], positions.bounds)

    def where(self, keep: np.ndarray) -> "Ragged":
        """The same rows with only the marked values."""
        kept = np.flatnonzero(keep)
        return Ragged(self.values[kept], np.searchsorted(kept, self.bounds))

    def to_lists(self) -> pa.ListArray:
        """The rows as an Arrow list column."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def to_binary(self) -> pa.LargeBinaryArray:
        """The bytes of each row as an Arrow column, without copying them."""
        offsets = self.bounds.astype(np.int64) * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """One row ``start, start + 1, ...`` for each start and length."""
    bounds = lengths_to_offsets(lengths)
    return Ragged(
        np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths), bounds
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Marks each value that differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def encode_utf8(texts: pa.Array) -> Ragged:
    """The bytes of each text. A null has none."""
    filled = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def iter_batch_slices(texts: pa.Array, size: int = BATCH_BYTES) -> Iterator[slice]:
    """Divide texts into runs of at most ``size`` bytes. A longer text is never cut: it forms a run of its own."""
    ends = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        fitting = int(np.searchsorted(ends, ends[start] + size, "right")) - 1
        stop = min(max(fitting, start + 1), start + BATCH_ROWS)
        yield slice(start, stop)
        start = stop


def rebatch_by_size(
    batches: Iterator[pa.RecordBatch], size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in ``small_batches`` of their ``text`` column."""
    return (
        batch[part]
        for batch in batches
        for part in iter_batch_slices(batch["text"], size)
    )
