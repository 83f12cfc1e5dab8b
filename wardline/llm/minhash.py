"""Shingling and MinHash LSH banding, using one-permutation hashing with optimal densification.

See Li, Owen and Zhang, "One Permutation Hashing" (2012), and Shrivastava, "Optimal Densification for Fast and
Accurate Minwise Hashing" (2017).
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from wardline.llm.arrays import Ragged, ragged_ranges, run_start_mask
from wardline.llm.words import make_ngram_hasher, splitmix64

SKETCH_COLUMNS = "n_shingles long, digest binary, buckets array<long>"


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate threshold and LSH parameters for candidate generation.

    Two texts are near duplicates if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at
    least ``min_percent``. The number of bands, each of ``band_rows`` rows, is chosen so that a pair exactly at the
    threshold shares no bucket with probability ``miss_rate``. More similar pairs have a far lower false negative rate.
    """

    shingle_words: int = 5
    min_percent: int = 75
    band_rows: int = 5
    miss_rate: float = 1e-5
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            0 < self.min_percent < 100
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.band_rows) > 0
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def bands(self) -> int:
        """The minimum number of bands needed to achieve ``miss_rate``."""
        return math.ceil(
            math.log(self.miss_rate)
            / math.log1p(-((self.min_percent / 100) ** self.band_rows))
        )

    def shingle_sets(
        self, word_hashes: np.ndarray, span_starts: np.ndarray, n_words: np.ndarray
    ) -> Ragged:
        """Return each word span's sorted, distinct shingle hashes. A span shorter than a shingle is hashed as one."""
        counts = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        starts = ragged_ranges(span_starts, counts)
        hashes = make_ngram_hasher(word_hashes)(
            starts.values, np.repeat(np.minimum(n_words, self.shingle_words), counts)
        )
        for start, stop in pairwise(starts.bounds.tolist()):
            hashes[start:stop].sort()
        distinct = run_start_mask(hashes)
        distinct[starts.bounds[:-1][counts > 0]] = True
        return Ragged(hashes, starts.bounds).where(distinct)

    def signatures(self, sets: Ragged) -> np.ndarray:
        """Return one signature row per set: the minimum hash in each of ``bands * band_rows`` equal-width bins.

        Empty bins are densified from the first non-empty bin in a random per-bin probe order shared by all sets.
        """
        n_bins = self.bands * self.band_rows
        bin_ids = (
            (sets.values >> np.uint64(32)) * np.uint64(n_bins) >> np.uint64(32)
        ).astype(np.int64)
        flat_idx = sets.owners * n_bins + bin_ids
        min_idx = np.flatnonzero(run_start_mask(flat_idx))
        signature, filled = (
            np.zeros(len(sets.lengths) * n_bins, dtype) for dtype in (np.uint64, bool)
        )
        signature[flat_idx[min_idx]], filled[flat_idx[min_idx]] = (
            sets.values[min_idx],
            True,
        )

        empty = np.flatnonzero(~filled & np.repeat(sets.lengths > 0, n_bins))
        empty_bin_ids = empty % n_bins
        probes = splitmix64(
            np.arange(n_bins**2, dtype=np.uint64) + np.uint64(self.seed << 32)
        ).reshape(n_bins, n_bins)
        for offsets in probes.argsort(axis=0) - np.arange(n_bins):
            sources = empty + offsets[empty_bin_ids]
            found = filled[sources]
            signature[empty[found]] = signature[sources[found]]
            empty = empty[~found]
            empty_bin_ids = empty_bin_ids[~found]
        return signature.reshape(-1, n_bins)

    def buckets(self, sets: Ragged) -> np.ndarray:
        """Return one row per set, with its LSH bucket for each band."""
        banded = self.signatures(sets).reshape(-1, self.bands, self.band_rows)
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.band_rows):
            buckets = splitmix64(buckets) + banded[:, :, row]
        return buckets.view(np.int64)

    def sketches(self, sets: Ragged) -> dict[str, pa.Array]:
        """Return the ``SKETCH_COLUMNS`` for each set: its size, a 128-bit content digest, and its ``buckets``."""
        buckets = self.buckets(sets)
        digests = [
            xxhash.xxh3_128_digest(sets.values[start:stop])
            for start, stop in pairwise(sets.bounds.tolist())
        ]
        return {
            "n_shingles": pa.array(sets.lengths, pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "buckets": Ragged(
                buckets.ravel(), np.arange(len(buckets) + 1) * self.bands
            ).to_lists(),
        }
