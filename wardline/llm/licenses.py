"""License detection using a positional inverted index of the rare words in license templates."""

import tomllib
from collections import Counter
from collections.abc import Sequence
from difflib import SequenceMatcher
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    run_start_mask,
    iter_batch_slices,
)
from wardline.llm.frames import with_struct_fields
from wardline.llm.words import TokenizedBatch, split_words

# Words consist of ASCII alphanumerics and any non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_FINDING_FIELDS = {
    "label": "string",
    "first_word": "int64",
    "n_words": "int64",
    "score": "double",
    "is_name": "bool",
}
_FINDINGS_TYPE = "array<struct<label: string, first_word: long, n_words: long, score: double, is_name: boolean>>"

# Mentioning a license by name is weaker evidence than including its notice.
NAME_SCORE = 0.5


class Template(NamedTuple):
    """A license notice or name. Without ``key_phrases``, the whole text must match word for word."""

    label: str
    text: str
    key_phrases: Sequence[str] = ()
    is_name: bool = False


NAMES = (
    Template("gpl", "GNU General Public License", is_name=True),
    Template("apache", "Apache License", is_name=True),
    Template("cc-by", "CC BY", is_name=True),
    Template("mit", "MIT License", is_name=True),
)


def default_templates() -> list[Template]:
    """Return the ``NAMES`` templates plus the notices in ``licenses.toml``."""
    notices = tomllib.loads(
        (files(__package__) / "licenses.toml").read_text(encoding="utf-8")
    )["notice"]
    return [
        *NAMES,
        *(
            Template(entry["label"], text, entry["key_phrases"])
            for entry in notices
            for text in entry["texts"]
        ),
    ]


class LicenseIndex:
    """Positional index of each template's top ``rare_words`` words, ranked by IDF across the templates.

    A notice matches if at least half of its rare words imply the same start position to within ``slack`` words, all
    its key phrases are present, and the words matched in order account for at least ``min_score`` of its IDF weight.
    """

    def __init__(
        self,
        templates: Sequence[Template],
        rare_words: int = 6,
        slack: int = 6,
        min_score: float = 0.7,
    ):
        self._templates = list(templates)
        self._slack = slack
        self._min_score = min_score
        tokenized = _tokenize_words([template.text for template in templates])
        self._texts = tokenized.hashes.to_lists().to_pylist()
        if not templates or not all(self._texts):
            raise ValueError("there must be templates, and each must have a word")
        self._phrases = [
            _tokenize_words(template.key_phrases).hashes.to_lists().to_pylist()
            for template in templates
        ]
        self._verbatim = np.array([not phrases for phrases in self._phrases])

        doc_freq = Counter(word for text in self._texts for word in set(text))
        self._weights = [
            np.log1p([len(templates) / doc_freq[word] for word in text])
            for text in self._texts
        ]
        # Break IDF ties by length, since longer words are less likely to occur in ordinary prose.
        word_lengths = np.split(
            tokenized.ends - tokenized.starts, tokenized.hashes.bounds[1:-1]
        )
        rare = [
            np.lexsort((-size, -weight))[:rare_words]
            for size, weight in zip(word_lengths, self._weights)
        ]
        self._quorum = np.array([len(positions) for positions in rare]) / np.where(
            self._verbatim, 1, 2
        )
        postings = sorted(
            (self._texts[i][pos], i, pos)
            for i, positions in enumerate(rare)
            for pos in positions
        )
        counts = Counter(word for word, _, _ in postings)
        self._vocabulary = pd.Index(list(counts), dtype=np.uint64)
        self._postings = Ragged(
            np.array([posting[1:] for posting in postings]),
            lengths_to_offsets(list(counts.values())),
        )

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count and its findings, sorted by start position."""
        words = split_words(texts, _SEPARATORS).hashes
        findings: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row, template_id, start in self._agreeing_starts(words):
            if finding := self._verify(
                words.values[words.bounds[row] : words.bounds[row + 1]],
                template_id,
                start,
            ):
                findings[row].append(finding)
        sorted_findings = [
            sorted(set(matches), key=lambda finding: (finding[1], finding))
            for matches in findings
        ]
        licenses = pa.array(sorted_findings, pa.list_(pa.struct(_FINDING_FIELDS)))
        return pa.StructArray.from_arrays(
            [words.lengths, licenses], ["n_words", "licenses"]
        )

    def _agreeing_starts(self, words: Ragged) -> list[list[int]]:
        """Return the ``[row, template_id, start]`` candidates with enough rare words at their expected offsets."""
        term_ids = self._vocabulary.get_indexer(words.values)
        hits = np.flatnonzero(term_ids >= 0)
        postings = self._postings.take(term_ids[hits])
        (template_ids, template_positions), hit_positions = (
            postings.values.T,
            hits[postings.owners],
        )
        rows = np.searchsorted(words.bounds, hit_positions, "right") - 1
        starts = hit_positions - words.bounds[rows] - template_positions
        # Pack into a single sort key that keeps the starts of different rows and templates far apart.
        keys = ((rows * len(self._templates) + template_ids) << 32) + starts
        order = np.argsort(keys)
        keys = keys[order]
        slack = np.where(self._verbatim[template_ids[order]], 0, self._slack)
        votes = np.searchsorted(keys, keys + slack, "right") - np.arange(len(keys))
        candidates = order[
            run_start_mask(keys) & (votes >= self._quorum[template_ids[order]])
        ]
        return np.stack(
            [rows[candidates], template_ids[candidates], starts[candidates]], axis=1
        ).tolist()

    def _verify(self, words: np.ndarray, template_id: int, start: int) -> tuple | None:
        template = self._templates[template_id]
        expected = self._texts[template_id]
        weights = self._weights[template_id]
        max_score = NAME_SCORE if template.is_name else 1.0
        if self._verbatim[template_id]:
            is_match = (
                start >= 0 and words[start : start + len(expected)].tolist() == expected
            )
            return (
                (template.label, start, len(expected), max_score, template.is_name)
                if is_match
                else None
            )
        window_start = max(start - self._slack, 0)
        window = words[window_start : start + len(expected) + 2 * self._slack].tolist()
        blocks = SequenceMatcher(
            None, expected, window, autojunk=False
        ).get_matching_blocks()[:-1]
        score = (
            sum(weights[block.a : block.a + block.size].sum() for block in blocks)
            / weights.sum()
        )
        begin = blocks[0].b
        end = blocks[-1].b + blocks[-1].size
        if score < self._min_score or not all(
            _contains_phrase(window[begin:end], phrase)
            for phrase in self._phrases[template_id]
        ):
            return None
        return (
            template.label,
            window_start + begin,
            end - begin,
            round(max_score * score, 4),
            template.is_name,
        )


def scan_licenses(docs: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Add ``n_words`` and ``licenses``, an array of every license name or notice found in the full ``text``.

    Each finding has a ``label``, a zero-based ``first_word``, ``n_words``, a ``score`` of at most 1, and an
    ``is_name`` flag. The index is serialized with the UDF and there is no shuffle, so every row is scanned
    independently, including duplicates. Null and empty texts have no words and no findings. Other columns pass
    through unless a result column has the same name. Empty input produces an empty DataFrame.
    """
    index = index or LicenseIndex(default_templates())

    @F.arrow_udf(f"struct<n_words: long, licenses: {_FINDINGS_TYPE}>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [index.scan(texts[batch_slice]) for batch_slice in iter_batch_slices(texts)]
        )

    return with_struct_fields(docs, scan("text"))


def _tokenize_words(texts: Sequence[str]) -> TokenizedBatch:
    return split_words(pa.array(texts, pa.string()), _SEPARATORS)


def _contains_phrase(words: list[int], phrase: list[int]) -> bool:
    return any(
        words[start : start + len(phrase)] == phrase for start in range(len(words))
    )
