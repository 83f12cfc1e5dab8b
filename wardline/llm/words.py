"""Word tokenization and n-gram hashing for batches of texts."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from wardline.llm.arrays import Ragged, lengths_to_offsets, encode_utf8

# Words are delimited by ASCII whitespace, defined as bytes for Python workers and as regexes for Spark.
WHITESPACE = b" \t\n\v\f\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_BASE = 0x9E3779B97F4A7C15


class TokenizedBatch(NamedTuple):
    """The 64-bit word hashes of each text, with each word's byte offsets in the batch."""

    text: Ragged
    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedBatch:
    """Lowercase A-Z, split on the ASCII ``separators``, and hash each word."""
    text = encode_utf8(texts)
    lowercased = text.values.tobytes().lower()
    in_word = np.frombuffer(
        lowercased.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = np.frombuffer(lowercased.translate(None, separators), np.uint8)
    encoded = (
        Ragged(word_bytes, lengths_to_offsets(ends - starts))
        .to_binary()
        .dictionary_encode()
    )
    vocab_hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    return TokenizedBatch(
        text,
        Ragged(
            vocab_hashes[encoded.indices.to_numpy()],
            np.searchsorted(starts, text.bounds),
        ),
        starts,
        ends,
    )


def make_ngram_hasher(
    hashes: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """Return a function that hashes each word n-gram in constant time, given its start index and length."""
    powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(_HASH_BASE, -1, 2**64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return lambda start, length: splitmix64(
        (prefix_sums[start + length] - prefix_sums[start]) * inverse_powers[start]
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit permutation in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
