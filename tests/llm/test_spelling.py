"""Test spelling groups against brute-force enumeration of single-character edits. All misspellings are synthetic."""

from collections import Counter
from itertools import combinations, permutations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import values
from wardline.llm import spelling
from wardline.llm.arrays import Ragged, lengths_to_offsets
from wardline.llm.frequency_trie import FrequencyTrie
from wardline.llm.spelling import group_spellings, extract_words

COLUMNS = ("word", "form", "root", "n", "n_near", "form_n")


def create_words_df(spark, counts):
    return spark.createDataFrame(
        pa.table({"word": pa.array(list(Counter(counts).elements()), pa.string())})
    )


def reference_spelling_groups(counts):
    alphabet = {"", *"".join(counts)}
    neighbors = {}
    forms = {}
    for word, n in counts.items():
        splits = [
            (word[:i], word[i + gap :]) for i in range(len(word) + 1) for gap in (0, 1)
        ]
        neighbors[word] = (
            {
                prefix + letter + suffix
                for prefix, suffix in splits
                for letter in alphabet
            }
            - {word}
        ) & counts.keys()
        most_frequent = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=word,
        )
        forms[word] = most_frequent if counts[most_frequent] >= 10 * n else None

    def find_root(word):
        return find_root(forms[word]) if forms[word] else word

    return sorted(
        (w, forms[w], find_root(w), n, len(neighbors[w]), counts.get(forms[w]))
        for w, n in counts.items()
    )


@given(
    st.lists(
        st.text("abcé", min_size=1, max_size=5), min_size=1, max_size=30, unique=True
    )
)
def test_trie_candidates_match_pairs_within_frequency_distance_one(words):
    code_points = Ragged(
        np.array([ord(letter) for letter in "".join(words)]),
        lengths_to_offsets(list(map(len, words))),
    )
    trie = FrequencyTrie(code_points, np.zeros(len(words), int))
    candidates = sorted(
        tuple(sorted(pair)) for batch in trie.candidates() for pair in zip(*batch)
    )
    pairs = combinations(enumerate(map(Counter, words)), 2)
    assert candidates == [
        (a, b)
        for (a, x), (b, y) in pairs
        if (x - y).total() <= 1 and (y - x).total() <= 1
    ]


@pytest.mark.parametrize("words_per_trie", [3, 10_000])
def test_dense_vocabulary_groups_match_brute_force(spark, words_per_trie):
    rng = Random(words_per_trie)
    words = {
        "".join(rng.choices("abé😀", [8, 5, 2, 1], k=rng.randint(7, 9)))
        for _ in range(2000)
    }
    stems = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(30)]
    words |= {
        stem[:i] + rng.choice(["", *"abcxyz"]) + stem[i + 1 :]
        for stem in stems * 3
        for i in range(9)
    }
    counts = {
        word: rng.choices([2, 3, 20, 200], [60, 20, 9, 1])[0] for word in sorted(words)
    }
    actual = values(
        group_spellings(create_words_df(spark, counts), words_per_trie=words_per_trie),
        *COLUMNS,
    )
    assert actual == reference_spelling_groups(counts)
    assert any(form not in (None, root) for _, form, root, *_ in actual)


def test_breaks_frequency_ties_and_resolves_correction_chains(spark):
    counts = {
        "hospital": 2000,
        "hospitál": 2000,
        "hospitol": 200,
        "hospitols": 20,
        "hspitols": 2,
        "hospitolz": 21,
    }
    words_df = create_words_df(
        spark, counts | {"hospitel": 1, "hospit": 50, "": 9, None: 9}
    ).withColumn("n", F.lit("x"))
    assert values(group_spellings(words_df), *COLUMNS) == [
        ("hospital", None, "hospital", 2000, 2, None),
        ("hospitol", "hospital", "hospital", 200, 4, 2000),
        ("hospitols", "hospitol", "hospital", 20, 3, 200),
        ("hospitolz", None, "hospitolz", 21, 2, None),
        ("hospitál", None, "hospitál", 2000, 2, None),
        ("hspitols", "hospitols", "hospital", 2, 1, 20),
    ]


def test_anagrams_with_shared_prefix_are_partitioned_into_bounded_tries(spark):
    words = ["sharedprefix" + "".join(letters) for letters in permutations("abcdefg")]
    vocabulary_df = spark.createDataFrame(
        list(enumerate(words)), "id long, word string"
    )
    sizes = values(
        spelling._partition_into_tries(vocabulary_df, 100).groupBy("trie").count(),
        "count",
    )
    assert max(sizes) <= 100 and sum(sizes) <= 8 * len(words)


def test_extracts_and_groups_words_from_edge_case_and_long_texts(spark):
    long_word = "ab" * 10_000
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, f"{long_word} {long_word}c-{long_word}"]
    ).withColumn("word", F.lit("x"))
    assert values(extract_words(docs_df, 5).where("doc_id = 5"), "word") == [
        "École",
        "École",
        "école",
    ]
    assert values(
        group_spellings(extract_words(docs_df.union(docs_df))), "word", "n", "n_near"
    ) == [
        (long_word, 4, 1),
        (f"{long_word}c", 2, 1),
    ]


def test_handles_empty_input_and_rejects_ratio_allowing_cycles(spark):
    assert group_spellings(extract_words(documents(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="ratio"):
        group_spellings(create_words_df(spark, {}), ratio=1)
