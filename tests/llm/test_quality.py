import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    document_table,
    documents,
    get_physical_plan,
    generate_words,
    read_sample_texts,
    words_of,
)
from tests.support import records, values
from wardline.llm.quality import QualityRule, assess_quality, drop_low_quality
from wardline.llm.queries import quality_verdicts, read_corpus_table

VALID_TEXT = " ".join(generate_words(120, 1))


def counted(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_counts_match_python_reference(spark, data_dir, tmp_path):
    half_repeated = (
        generate_words(25, 2) + generate_words(50, 3) + generate_words(25, 2)
    )
    boundary_texts = [
        " ".join(half_repeated),
        " ".join(half_repeated[:60] + half_repeated[61:]),
        " ".join(generate_words(49, 4)),
        " ".join(generate_words(50, 4)),
    ]
    texts = [
        *read_sample_texts(data_dir),
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "a a a a",
        "a b",
        " ".join(generate_words(100_000, 5) * 2),
    ]
    rows = records(
        quality_verdicts(
            spark, write_data_dir(tmp_path, documents=document_table(texts))
        ),
        "doc_id",
    )
    assert [{name: row[name] for name in counted("")} for row in rows] == list(
        map(counted, texts)
    )
    assert not any(row["kept"] and row["base_failed"] for row in rows)


def test_verdicts_agree_with_labels(spark, data_dir):
    labeled_df = quality_verdicts(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        values(labeled_df.where("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, True] > 100 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 10 * confusion_matrix[0, True]


def test_each_rule_flags_only_its_own_violation(spark):
    words = generate_words(120, 1)
    failing_text_by_rule = {
        "odd_word_length": " ".join(
            word * 4 if len(word) > 3 else word for word in words
        ),
        "symbols": VALID_TEXT + " #" + "#" * 20,
        "few_letters": " ".join(f"{word} {n:06d}" for n, word in enumerate(words)),
        "shouting": " ".join(word.upper() if len(word) > 3 else word for word in words),
        "few_stop_words": " ".join(word for word in words if len(word) > 3),
        "repeated_lines": VALID_TEXT + "\nmenu" * 5,
        "bullet_list": "\n".join(
            "- " + " ".join(words[n : n + 10]) for n in range(0, 120, 10)
        ),
        "cut_off_lines": VALID_TEXT + "...",
    }
    rows = records(
        assess_quality(documents(spark, [*failing_text_by_rule.values(), VALID_TEXT])),
        "doc_id",
    )
    assert [row["failed_rules"] for row in rows] == [
        *([name] for name in failing_text_by_rule),
        [],
    ]


def test_stop_word_rule_applies_only_to_supported_languages(spark):
    text = " ".join(word for word in generate_words(120, 1) if len(word) > 3)
    docs_df = documents(
        spark, [{"text": text, "lang": lang} for lang in ("en", "fi", None)]
    )
    assert values(drop_low_quality(docs_df), "doc_id") == [1, 2]
    assert drop_low_quality(docs_df.drop("lang")).count() == 3


def test_custom_rules_are_validated_and_applied(spark):
    docs_df = documents(spark, ["one", "one two", "one two three"])
    assert values(
        drop_low_quality(docs_df, [QualityRule("two", "n_words", 2, 2)]), "doc_id"
    ) == [1]
    assert drop_low_quality(docs_df, []).count() == 3
    for rule in (
        QualityRule("unknown", "height", 1),
        QualityRule("unbounded", "n_words"),
    ):
        with pytest.raises(ValueError, match=rule.name):
            drop_low_quality(docs_df, [rule])


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    docs_df = documents(
        spark, [{"doc_id": None, "text": VALID_TEXT, "source": None}] * 2 + [None]
    )
    docs_df = docs_df.withColumns(
        {
            name: F.lit("mine")
            for name in ("KEPT", "words", "body", "counts", "result", "a.b")
        }
    )
    assert values(assess_quality(docs_df), "kept", "words") == [
        (False, "mine"),
        (True, "mine"),
        (True, "mine"),
    ]
    assert records(drop_low_quality(docs_df)) == records(
        docs_df.where("text IS NOT NULL")
    )
    assert assess_quality(documents(spark, [])).collect() == []


def test_plan_has_no_shuffle_or_python_udf(spark, data_dir):
    assert not re.search(
        "Exchange|Python|Arrow|Generate",
        get_physical_plan(quality_verdicts(spark, data_dir)),
    )
