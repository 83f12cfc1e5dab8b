"""Tries keyed by letter-group counts, for finding candidate word pairs within edit distance 1.

An edit decrements at most one group's count and increments at most one other. The search therefore follows a word's
count vector down the trie, allowing at most one -1 and one +1 difference along the path.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wardline.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    ragged_ranges,
    run_start_mask,
)

LETTER_GROUPS = 12

# Maximum number of node pairs or word pairs processed at once.
_PAIRS_PER_BATCH = 2**16
# Next allowed count difference, keyed by the number already used. A -1 for one word is a +1 for the other, so
# requiring the -1 first finds every pair exactly once.
_NEXT_DIFFERENCE = {0: -1, 1: +1}


class _TrieLevel(NamedTuple):
    """The nodes at one depth, sorted by ``paths``: parent index in the high bits, letter count in the low bits."""

    paths: np.ndarray
    # Offset of the first child of each node in the parent level.
    first_child: np.ndarray


class FrequencyTrie:
    """One trie per distinct value of ``roots``, over words as code points. Level n branches on the count of group n."""

    def __init__(self, words: Ragged, roots: np.ndarray, groups: int = LETTER_GROUPS):
        flat_idx = words.owners * groups + _assign_letter_groups(words.values, groups)
        vectors = np.bincount(flat_idx, minlength=len(roots) * groups).reshape(
            -1, groups
        )
        order = np.lexsort([*vectors.T[::-1], roots])
        nodes = np.cumsum(run_start_mask(roots[order])) - 1
        self.levels = []
        for counts in vectors[order].T:
            paths = nodes << 32 | counts
            is_new = run_start_mask(paths)
            self.levels.append(
                _TrieLevel(
                    paths[is_new], lengths_to_offsets(np.bincount(nodes[is_new]))
                )
            )
            nodes = np.cumsum(is_new) - 1
        self.leaves = Ragged(order, lengths_to_offsets(np.bincount(nodes)))

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each same-trie word pair with counts within the edit budget once. The second word is never longer."""
        word_ids, starts, sizes = *self.leaves, self.leaves.lengths
        for query, matched in self._near_leaves():
            offsets = lengths_to_offsets(sizes[query] * sizes[matched])
            for start in range(0, offsets[-1], _PAIRS_PER_BATCH):
                flat_idx = np.arange(start, min(start + _PAIRS_PER_BATCH, offsets[-1]))
                pair = np.searchsorted(offsets, flat_idx, "right") - 1
                row, column = np.divmod(flat_idx - offsets[pair], sizes[matched[pair]])
                keep = (query[pair] != matched[pair]) | (row < column)
                yield word_ids[starts[query[pair]] + row][keep], word_ids[
                    starts[matched[pair]] + column
                ][keep]

    def _near_leaves(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching leaf pairs depth first. Words share a traversal along their count vectors' common prefix."""
        roots = np.arange(len(self.levels[0].first_child) - 1)
        stack = [(0, 0, roots, roots)]
        while stack:
            depth, n_diffs, query, matched = stack.pop()
            if len(query) > _PAIRS_PER_BATCH:
                stack.append(
                    (
                        depth,
                        n_diffs,
                        query[_PAIRS_PER_BATCH:],
                        matched[_PAIRS_PER_BATCH:],
                    )
                )
                query = query[:_PAIRS_PER_BATCH]
                matched = matched[:_PAIRS_PER_BATCH]
            if depth == len(self.levels):
                yield query, matched
                continue
            paths, first_child = self.levels[depth]
            children = ragged_ranges(
                first_child[query], first_child[query + 1] - first_child[query]
            )
            exact_paths = (
                matched[children.owners] << 32 | paths[children.values] & 0xFFFFFFFF
            )
            for difference in {0, _NEXT_DIFFERENCE.get(n_diffs, 0)}:
                positions = np.searchsorted(paths, exact_paths + difference)
                exists = paths.take(positions, mode="clip") == exact_paths + difference
                if exists.any():
                    stack.append(
                        (
                            depth + 1,
                            n_diffs + abs(difference),
                            children.values[exists],
                            positions[exists],
                        )
                    )


def _assign_letter_groups(letters: np.ndarray, groups: int) -> np.ndarray:
    """Return each letter's group, assigned in snake order by frequency to keep the groups roughly balanced."""
    rank = np.argsort(np.argsort(-np.bincount(letters), kind="stable")) % (2 * groups)
    return np.minimum(rank, 2 * groups - 1 - rank)[letters]
