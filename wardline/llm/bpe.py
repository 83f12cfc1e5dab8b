"""Vectorized byte-level BPE on ragged arrays: each step merges the lowest-ranked pair of every pre-token in a batch."""

import json
import os
import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import pre_tokenizers

from wardline.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    ragged_ranges,
    run_start_mask,
    encode_utf8,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# Suffixes that form a single pre-token with a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_NO_MERGE = np.iinfo(np.uint32).max
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class ByteBpe:
    """Byte-level BPE tokenizer that produces the same ids as the ``tokenizers`` package, without adding special tokens.

    As in ``tokenizers``, a special token's string in the input is encoded as that token. ``path`` defaults to
    ``DEFAULT_VOCABULARY`` in the ``TOKENIZER_DIR`` directory. The merge table is serialized with the task closure,
    so executors need no access to the file.
    """

    def __init__(self, path: str | None = None):
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        config = json.loads(file.read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(config):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._byte_ids = np.array(
            [vocab[symbol] for symbol in _byte_symbols()], np.int32
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self._classes: dict[int, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, or 0 for a null."""
        pre_tokens, symbols = self._tokenize(texts)
        return np.diff(
            lengths_to_offsets(symbols.lengths[pre_tokens.values])[pre_tokens.bounds]
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, or an empty sequence for a null."""
        pre_tokens, symbols = self._tokenize(texts)
        ids = symbols.take(pre_tokens.values)
        return Ragged(ids.values, ids.bounds[pre_tokens.bounds])

    def _tokenize(self, texts: pa.Array) -> tuple[Ragged, Ragged]:
        """Return each text's dictionary-encoded pre-tokens, and the token ids of each dictionary entry."""
        text = encode_utf8(texts)
        offsets = np.flatnonzero(self._pre_token_cuts(text))
        encoded = Ragged(text.values, offsets).to_binary().dictionary_encode()
        entry_bytes = encode_utf8(encoded.dictionary)
        symbols = self._byte_ids[entry_bytes.values]
        keep = np.ones(len(entry_bytes.values), bool)
        for content, special_id in self._special_ids.items():
            if (row := pc.index(encoded.dictionary, content).as_py()) >= 0:
                symbols[entry_bytes.bounds[row]] = special_id
                keep[entry_bytes.bounds[row] + 1 : entry_bytes.bounds[row + 1]] = False
        merged = self._merge(Ragged(symbols, entry_bytes.bounds).where(keep))
        return (
            Ragged(encoded.indices.to_numpy(), np.searchsorted(offsets, text.bounds)),
            merged,
        )

    def _merge(self, sequences: Ragged) -> Ragged:
        """Apply BPE merges until no mergeable pair remains, dropping finished sequences from the working arrays."""
        symbols = sequences.values
        lengths = sequences.lengths
        output_starts = sequences.bounds[:-1]
        output = np.full(len(symbols), -1, np.int32)
        # Merge rank of each symbol paired with its right neighbour.
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(lengths):
            bounds = lengths_to_offsets(lengths)
            ranks[bounds[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            active = min_ranks != _NO_MERGE
            keep = target_ranks != _NO_MERGE
            output[ragged_ranges(output_starts[~active], lengths[~active]).values] = (
                symbols[~keep]
            )
            positions = _drop_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & keep)
            )
            symbols[positions] = self._merged_ids[ranks[positions]]
            keep[positions + 1] = False
            lengths = (lengths - np.diff(np.searchsorted(positions, bounds)))[active]
            output_starts = output_starts[active]
            keep_idx = np.flatnonzero(keep)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            positions = np.searchsorted(keep_idx, positions)
            ranks[positions - 1] = self._ranks(
                symbols[positions - 1], symbols[positions]
            )
            ranks[positions] = self._ranks(
                symbols[positions], symbols.take(positions + 1, mode="clip")
            )
        return Ragged(output, sequences.bounds).where(output >= 0)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # ``get_indexer`` returns -1 for a missing pair, which wraps to ``_NO_MERGE`` as uint32.
        return self._pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.uint32
        )

    def _pre_token_cuts(self, text: Ragged) -> np.ndarray:
        """Return a mask of pre-token starts under the byte-level split pattern, plus the end of the batch."""
        data = text.values
        classes = self._byte_classes(text.values)
        specials = self._special_spans(text)
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[text.bounds] = hard_boundaries[specials.ravel()] = True
        boundaries = hard_boundaries.copy()
        boundaries[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last whitespace character before other text. A plain space becomes that text's prefix.
        last_whitespace = np.flatnonzero(
            (classes == _SPACE) & boundaries[1:] & ~hard_boundaries[1:]
        )
        boundaries[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
        while (is_continuation := data[last_whitespace] >> 6 == 0b10).any():
            last_whitespace -= is_continuation
        boundaries[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, start=1):
                matches = matches[~hard_boundaries[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            boundaries[matches + 1], boundaries[matches + 1 + len(suffix)] = False, True

        boundaries[
            ragged_ranges(
                specials[:, 0] + 1, specials[:, 1] - specials[:, 0] - 1
            ).values
        ] = False
        return boundaries

    def _special_spans(self, text: Ragged) -> np.ndarray:
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        data = text.values.tobytes()
        spans = [
            match.span()
            for bounds in pairwise(text.bounds)
            for match in pattern.finditer(data, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Return the character class for each UTF-8 byte."""
        ascii_classes = bytes(map(self._class_of, range(128))).ljust(256)
        classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
        non_ascii = np.flatnonzero(data >= 128)
        codes, uniques = pd.factorize(
            np.frombuffer(
                data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
            )
        )
        class_lookup = np.array(
            [self._class_of(code_point) for code_point in uniques.tolist()], np.uint8
        )
        classes[non_ascii] = class_lookup[codes][
            np.cumsum(data[non_ascii] >= 0b1100_0000) - 1
        ]
        return classes

    def _class_of(self, code_point: int) -> int:
        """Classify a code point by probing the pre-tokenizer, whose Unicode version may differ from Python's."""
        if code_point not in self._classes:
            split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
            probes = (("a", _LETTER), ("1", _NUMBER), ("!", _OTHER))
            matches = (
                char_class
                for probe, char_class in probes
                if len(split(probe + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, _SPACE)
        return self._classes[code_point]


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Resolve overlapping pairs, as in ``aaaa``, by keeping every other one from the left."""
    indices = np.arange(len(positions))
    run_start = np.maximum.accumulate(
        np.where(run_start_mask(positions - indices), indices, 0)
    )
    return positions[(indices - run_start) & 1 == 0]


def _byte_symbols() -> list[str]:
    """Return each byte's vocabulary symbol: printable bytes map to themselves, the rest to U+0100 onwards."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return [
        chr(256 + unprintable.index(byte)) if byte in unprintable else chr(byte)
        for byte in range(256)
    ]


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        model.get("type") == "BPE"
        and not any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
