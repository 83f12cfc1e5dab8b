import os
from collections import Counter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    document_table,
    documents,
    replace_words,
    generate_words,
)
from tests.support import records, values
from wardline.llm.bpe import DEFAULT_VOCABULARY
from wardline.llm.queries import read_corpus_table

CONFLICTING_COLUMNS = ("kept", "size", "spans", "length", "offset")


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_docs = [
        {"text": " ".join(generate_words(100, n)), "source": "ab"[n % 2]}
        for n in range(40)
    ]
    # The email address is synthetic.
    pii_doc = {
        "doc_id": 50,
        "text": " ".join([*generate_words(80, 50), "jo@example.org"]),
        "source": "a",
    }
    null_id_doc = {
        "doc_id": None,
        "text": " ".join(generate_words(3000, 51)),
        "source": None,
        "lang": None,
    }
    duplicates = [
        {"doc_id": 60, "text": " ".join(replace_words(generate_words(100, 0), {9}, 0))},
        clean_docs[1] | {"doc_id": 1},
    ]
    table = document_table(
        [*clean_docs, *EDGE_CASE_TEXTS, "spam " * 99, pii_doc, null_id_doc, *duplicates]
    )
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["mine"] * len(table)))

    output_dir = str(tmp_path / "stages")
    pieces = records(
        corpus_pipeline.run(
            spark, write_data_dir(tmp_path, documents=table), output_dir
        )
    )
    stages = [
        records(read_corpus_table(spark, output_dir, name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        list(row) == table.column_names and row["size"] == "mine"
        for stage in stages
        for row in stage
    )
    filtered, deduped, redacted, mixed = (
        Counter(row["doc_id"] for row in stage) for stage in stages
    )
    assert filtered == Counter([*range(40), 50, None, 60, 1])
    assert deduped == redacted == Counter([*range(40), 50, None])
    assert mixed.keys() <= redacted.keys() and set(mixed.values()) == {1, 2}
    assert {row["text"][-8:] for row in stages[-1] if row["doc_id"] == 50} == {
        " [EMAIL]"
    }

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    expected = Counter(
        (row["doc_id"], n)
        for row in stages[-1]
        for n in [*tokenizer.encode(row["text"]).ids, 0]
    )
    assert (
        Counter(
            (row["doc_id"], n)
            for row in pieces
            for n in np.frombuffer(row["ids"], "<u4").tolist()
        )
        == expected
    )
    assert len({(row["sequence_id"], row["offset"]) for row in pieces}) == len(pieces)


def test_downstream_stages_each_handle_null_empty_and_very_long_texts(spark):
    # The email address is synthetic.
    long_text = " ".join([*generate_words(120_000, 1), "jo@example.org"])
    docs = documents(spark, [None, "", long_text, None, long_text])
    stages = dict(corpus_pipeline.STAGES)
    assert values(stages["near_duplicates"](spark, docs, ""), "doc_id") == [0, 1, 2, 3]
    redacted = long_text.replace("jo@example.org", "[EMAIL]")
    assert values(stages["personal_data"](spark, docs, ""), "text") == [
        None,
        None,
        "",
        redacted,
        redacted,
    ]
    assert values(stages["source_mix"](spark, docs, ""), "text") == [long_text] * 3
    lengths = values(
        stages["packing"](spark, docs, "").groupBy("doc_id").sum("length"),
        "sum(length)",
    )
    assert lengths[:3] == [1, 1, 1] and lengths[3] == lengths[4] > 120_000


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_dir(tmp_path, documents=document_table([]))
        ).collect()
        == []
    )
