"""Seed-and-extend passage matching over runs of whole lines that are long enough to compare."""

import numpy as np

from wardline.llm.minhash import MinHash
from wardline.llm.words import TokenizedBatch


def line_offsets(words: TokenizedBatch) -> np.ndarray:
    """Return the word offset of each line that contains words, plus the end offset of the last line."""
    return np.union1d(_word_indices_after_newlines(words), words.hashes.bounds)


def find_line_runs(
    words: TokenizedBatch, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word offsets, word counts and line counts of runs covering every text of at least ``min_words``.

    One run starts at each line and one ends at the end of each text, each spanning the fewest lines that reach
    ``min_words``. Each block of consecutive short lines also forms a run, both with and without splitting at blank
    lines, so that a hard-wrapped paragraph matches its single-line duplicate.
    """
    lines = line_offsets(words)
    doc_bounds = words.hashes.bounds
    breaks = _word_indices_after_newlines(words)
    forward_stops = lines[
        np.minimum(np.searchsorted(lines, lines[:-1] + min_words), len(lines) - 1)
    ]
    tail_starts = lines[
        np.maximum(np.searchsorted(lines, doc_bounds[1:] - min_words, "right") - 1, 0)
    ]
    is_long = np.diff(lines) >= min_words
    blocks = np.unique(
        np.concatenate([doc_bounds, lines[:-1][is_long], lines[1:][is_long]])
    )
    paragraphs = np.union1d(blocks, breaks[1:][np.diff(breaks) == 0])
    starts = np.concatenate([lines[:-1], tail_starts, blocks[:-1], paragraphs[:-1]])
    stops = np.concatenate([forward_stops, doc_bounds[1:], blocks[1:], paragraphs[1:]])
    valid = (stops - starts >= min_words) & (
        np.searchsorted(doc_bounds, starts, "right")
        == np.searchsorted(doc_bounds, stops)
    )
    starts, stops = np.divmod(
        np.unique(starts[valid] * (doc_bounds[-1] + 1) + stops[valid]),
        doc_bounds[-1] + 1,
    )
    return (
        starts,
        stops - starts,
        np.searchsorted(lines, stops) - np.searchsorted(lines, starts),
    )


def extend_passages(
    matches: np.ndarray,
    lines: np.ndarray,
    seeds: np.ndarray,
    min_words: int,
    minhash: MinHash,
) -> list[tuple[int, int]]:
    """Return the word offset and length of each passage that a document shares with another.

    ``matches`` holds the sorted word offsets of the shared shingles, and ``seeds`` the start and end offsets of line
    runs. A seed is accepted if enough of its shingles are shared. Its passage spans its first to last matching word
    and extends across edits no longer than a shingle, so unique lines around a duplicate are excluded.
    """
    size = minhash.shingle_words
    low = np.searchsorted(matches, seeds[:, 0])
    high = np.searchsorted(matches, seeds[:, 1] - size, "right")
    accepted = (high > low) & (
        100 * (high - low)
        >= minhash.min_percent * (seeds[:, 1] - seeds[:, 0] - size + 1)
    )
    if not accepted.any():
        return []
    n_opened, n_closed = (
        np.bincount(endpoints[accepted], minlength=len(matches))
        for endpoints in (low, high - 1)
    )
    is_gap = (np.diff(matches) > 2 * size) & (np.cumsum(n_opened - n_closed)[:-1] == 0)
    bounds = np.concatenate([[0], np.flatnonzero(is_gap) + 1, [len(matches)]])
    has_seed = np.add.reduceat(n_opened, bounds[:-1]) > 0
    starts, stops = (
        matches[bounds[:-1][has_seed]],
        matches[bounds[1:][has_seed] - 1] + size,
    )

    # An edit near a line boundary stops the words beyond it from matching, so include mostly covered lines in full.
    top = np.searchsorted(lines, starts, "right")
    bottom = np.searchsorted(lines, stops)
    n_before = starts - lines[top - 1]
    n_after = lines[bottom] - stops
    starts = starts - n_before * ((n_before <= size) & (n_before < lines[top] - starts))
    stops = stops + n_after * (
        (n_after <= size) & (n_after < stops - lines[bottom - 1])
    )
    return [
        (start, count)
        for start, count in zip(starts.tolist(), (stops - starts).tolist())
        if count >= min_words
    ]


def _word_indices_after_newlines(words: TokenizedBatch) -> np.ndarray:
    return np.searchsorted(words.starts, np.flatnonzero(words.text.values == ord("\n")))
