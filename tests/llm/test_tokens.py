import os
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    document_table,
    documents,
    generate_words,
    read_sample_texts,
)
from tests.support import largest_task_share, records, values
from wardline.llm.bpe import DEFAULT_VOCABULARY, ByteBpe
from wardline.llm.packing import assemble_sequences, pack_pieces, plan_packing
from wardline.llm.queries import packed_pieces, token_counts
from wardline.llm.tokens import count_tokens, tokenize_into_pieces

# Fragments that exercise edge cases in the pre-tokenization regex and special token handling.
EDGE_CASE_FRAGMENTS = [
    *"ast'' \n\t1!é中😀½ \u0085\x1ć",
    "re",
    "ll",
    "  ",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return ByteBpe()


@pytest.fixture(scope="module")
def encode():
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_tokenizers_library(tokenizer, encode, texts):
    batch = pa.array(texts, pa.string())
    assert tokenizer.encode(batch).to_lists().to_pylist() == list(map(encode, texts))
    assert tokenizer.count(batch).tolist() == [len(encode(text)) for text in texts]


def test_long_runs_merge_left_to_right(tokenizer, encode):
    texts = [
        "a" * 100_001,
        "=" * 777,
        " " * 99 + "x",
        "".join(generate_words(2000, 1)),
        "0" * 333,
    ]
    assert tokenizer.encode(pa.array(texts)).to_lists().to_pylist() == list(
        map(encode, texts)
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_document_token_counts_match_reference(spark, encode, data_dir, tmp_path):
    texts = [
        *read_sample_texts(data_dir),
        *EDGE_CASE_TEXTS,
        " a" * 1024,
        " a" * 1025,
        " ".join(generate_words(1000, 1)) * 800,
    ]
    expected = [(len((text or "").encode()), len(encode(text))) for text in texts]
    rows = records(
        token_counts(spark, write_data_dir(tmp_path, documents=document_table(texts))),
        "doc_id",
    )
    assert [(row["n_bytes"], row["n_tokens"]) for row in rows] == expected
    assert [row["over_limit"] for row in rows] == [
        count > 1024 for _, count in expected
    ]


def test_count_tokens_handles_null_ids_duplicates_column_collisions_and_empty_input(
    spark, tokenizer
):
    docs_df = documents(spark, [{"doc_id": None, "text": "a b"}] * 2).withColumn(
        "n_tokens", F.lit("mine")
    )
    assert (
        values(count_tokens(docs_df, tokenizer), "doc_id", "n_tokens")
        == [(None, 2)] * 2
    )
    assert count_tokens(documents(spark, []), tokenizer).collect() == []


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_gapless_sequences(placements, capacity):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_packing_plan_sequence_count_matches_best_fit_decreasing(lengths):
    placements = [
        (
            entry.first_sequence + n // entry.per_sequence,
            entry.first_offset + n % entry.per_sequence * entry.length,
            entry.length,
        )
        for entry in plan_packing(Counter(lengths), 30)
        for n in range(entry.pieces)
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert count_gapless_sequences(placements, 30) == best_fit_decreasing(lengths, 30)


def test_packing_plan_size_is_bounded_for_large_corpus():
    rng = Random(1)
    assert (
        len(
            plan_packing(
                {length: rng.randrange(10**9) for length in range(1, 2049)}, 2048
            )
        )
        < 50_000
    )


def test_packed_pieces_cover_each_token_once_with_best_fit_sequence_count(
    spark, encode, data_dir, tmp_path, like_a_cluster
):
    texts = [
        *read_sample_texts(data_dir),
        *EDGE_CASE_TEXTS,
        *(" a" * count for count in (2046, 2047, 2048, 4095, 300_000)),
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array([*encode(text), 0], "<u4")
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed_df = packed_pieces(
        spark, write_data_dir(tmp_path, documents=document_table(texts))
    )
    assert (
        values(packed_df, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    sequence_count = count_gapless_sequences(
        values(packed_df, "sequence_id", "offset", "length"), 2048
    )
    assert sequence_count == best_fit_decreasing([piece[3] for piece in expected], 2048)


def test_packing_handles_null_ids_duplicates_column_collisions_and_empty_input(
    spark, tokenizer, encode
):
    docs_df = documents(
        spark,
        [{"doc_id": None, "text": "one two"}] * 2
        + [{"doc_id": 7, "text": "three"}, None],
    )
    pieces_df = tokenize_into_pieces(
        docs_df.withColumn("length", F.lit("mine")), tokenizer, 5, end_id=9
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({"rank": F.lit("mine"), "offset": F.lit("mine")}), 5
    )
    assert set(values(packed_df, "rank")) == {"mine"}
    sequences = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in values(assemble_sequences(packed_df), "ids")
    ]
    assert sorted(sequences, key=len) == [
        [*encode("one two"), 9, 9],
        [*encode("one two"), 9, *encode("three"), 9],
    ]
    assert (
        pack_pieces(
            tokenize_into_pieces(documents(spark, []), tokenizer, 5, 0), 5
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="between 1 and 2"):
        pack_pieces(pieces_df, 2)


def test_placement_of_tied_pieces_is_independent_of_input_order(spark):
    def get_placements(token_expr):
        columns = [
            "7L AS doc_id",
            "0 AS piece",
            "2L AS length",
            f"unhex(hex(240 + {token_expr})) AS ids",
        ]
        packed_df = pack_pieces(
            spark.range(12, numPartitions=1).selectExpr(*columns), 5
        )
        return {
            bytes(row.ids): (row.sequence_id, row.offset) for row in packed_df.collect()
        }

    ascending_placements = get_placements("id")
    assert len(set(ascending_placements.values())) == 12
    assert get_placements("11 - id") == ascending_placements


def test_ranking_equal_length_pieces_does_not_cause_skew(spark, like_a_cluster):
    packed_df = pack_pieces(
        spark.range(4000).selectExpr("id AS doc_id", "0 AS piece", "100L AS length")
    )
    assert largest_task_share(packed_df) < 0.5
    assert (
        count_gapless_sequences(
            values(packed_df, "sequence_id", "offset", "length"), 2048
        )
        == 200
    )
