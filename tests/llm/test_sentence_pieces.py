"""Test that encoding via the distinct-word lookup table matches ``sentencepiece`` run on whole texts."""

import hashlib
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_words,
    read_sample_texts,
)
from tests.support import values
from wardline.llm.queries import sentence_piece_round_trips
from wardline.llm.sentence_pieces import SentencePieceModel, decode_ids, encode_texts


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel()


@pytest.fixture(scope="module")
def library(model):
    return model.processor()


def test_sample_document_digests_match_sentencepiece(spark, data_dir, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    actual = values(
        sentence_piece_round_trips(spark, data_dir),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    encoded = library.encode(read_sample_texts(data_dir))
    expected = [
        (len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(library.decode(ids)))
        for ids in encoded
    ]
    assert [row[1:] for row in actual] == expected


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 2000, "shard_bytes": 200_000}])
def test_edge_case_encoding_matches_sentencepiece(spark, model, library, sizes):
    rng = Random(5)
    fragments = [
        " ",
        " ",
        "  ",
        " " * 17,
        "▁",
        "\n",
        "\t",
        "the",
        "é",
        "中",
        "😀",
        "\0",
        "<s>",
        "<0x41>",
        "12",
        "�",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(30_000, 1)),
        "ab" * 50_000,
        " " * 5000,
    ]
    actual = values(
        encode_texts(documents(spark, texts), model, **sizes), "doc_id", "ids"
    )
    assert actual == list(enumerate(library.encode([text or "" for text in texts])))


def test_each_distinct_word_is_segmented_once_per_corpus(spark, model):
    segmented_count = spark.sparkContext.accumulator(0)
    load_processor = model.processor

    class CountingModel:
        def processor(self):
            self.loaded = load_processor()
            self.piece_to_id = self.loaded.piece_to_id
            return self

        def encode(self, words):
            segmented_count.add(len(words))
            return self.loaded.encode(words)

    words = generate_words(300, 2)
    texts = [" ".join(Random(seed).choices(words, k=50)) for seed in range(200)]
    encoded_df = encode_texts(
        documents(spark, texts), CountingModel(), block_bytes=3000
    )
    assert len(encoded_df.collect()) == 200
    assert segmented_count.value == len(set(" ".join(texts).split()))
    assert "Bucketed: true" in get_physical_plan(encoded_df)


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(
    spark, model, library
):
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [(None, "a b"), (1, "c"), (1, "c"), (1, None)]
    ]
    docs_df = documents(spark, rows).withColumns(
        dict.fromkeys(["ids", "block", "words"], F.lit("x"))
    )
    expected = [(None, library.encode("a b")), (1, []), *[(1, library.encode("c"))] * 2]
    assert values(encode_texts(docs_df, model), "doc_id", "ids") == expected
    assert values(encode_texts(documents(spark, [None, ""]), model), "ids") == [[], []]
    assert decode_ids(encode_texts(documents(spark, []), model), model).isEmpty()


def test_decoding_matches_sentencepiece_and_returns_null_for_invalid_ids(
    spark, model, library
):
    id_lists = [[], [1, 0, 2], [200, 3, 255], library.encode("  ¡hola 😀 ")]
    rows = [
        (n, ids, "old")
        for n, ids in enumerate([*id_lists, None, [5, None], [-1], [32_000]])
    ]
    decoded_df = decode_ids(
        spark.createDataFrame(rows, "n int, ids array<int>, decoded string"), model
    )
    assert decoded_df.columns == ["n", "ids", "decoded"]
    assert [text for _, text in values(decoded_df, "n", "decoded")] == [
        *map(library.decode, id_lists),
        "",
        None,
        None,
        None,
    ]


def test_rejects_model_with_pieces_crossing_word_boundaries(model, tmp_path):
    # Deliberately corrupt the model by moving the word boundary marker to the middle of one piece.
    (tmp_path / "crossing.model").write_bytes(
        model.content.replace("▁which".encode(), "wh▁ich".encode(), 1)
    )
    with pytest.raises(ValueError, match="cross"):
        SentencePieceModel(str(tmp_path / "crossing.model"))
