import re
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    document_table,
    documents,
    lower_ascii,
    generate_words,
    read_sample_texts,
)
from tests.support import records, values
from wardline.llm import licenses
from wardline.llm.licenses import (
    LicenseIndex,
    Template,
    default_templates,
    scan_licenses,
)
from wardline.llm.queries import license_findings

NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"


@pytest.fixture(scope="module")
def notices():
    index = LicenseIndex(default_templates())
    return lambda text: [
        hit
        for hit in index.scan(pa.array([text]))[0]["licenses"].as_py()
        if not hit["is_name"]
    ]


def named(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    phrases = [(phrase.split(), label) for phrase, label in NAMES.items()]
    hits = [
        (n, label)
        for phrase, label in phrases
        for n in range(len(words))
        if words[n : n + len(phrase)] == phrase
    ]
    return {
        "n_words": len(words),
        "n_base": len(hits),
        "first_word": min(hits, default=[None])[0],
        "last_word": max(hits, default=[None])[0],
        "base_labels": ",".join(sorted({label for _, label in hits})),
    }


def test_license_name_detection_matches_naive_search(spark, data_dir, tmp_path):
    rng = Random(1)
    parts = [
        "GNU General ",
        "public ",
        "License",
        "apache_",
        "CC-",
        "by ",
        "mit\n",
        " ",
        "é",
        " ",
        "2.0 ",
        "İ",
    ]
    texts = [
        *read_sample_texts(data_dir),
        *EDGE_CASE_TEXTS,
        "cc",
        "by",
        " ".join(generate_words(200_000, 1)) + " MIT license",
    ]
    texts += [
        "cc by " * 5000,
        *("".join(rng.choices(parts, k=rng.randint(1, 15))) for _ in range(3000)),
    ]
    rows = records(
        license_findings(
            spark, write_data_dir(tmp_path, documents=document_table(texts))
        ),
        "doc_id",
    )
    assert [{name: row[name] for name in named("")} for row in rows] == list(
        map(named, texts)
    )
    for row in rows:
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])


@pytest.mark.parametrize(
    "template", [t for t in default_templates() if not t.is_name], ids=lambda t: t.label
)
def test_detects_each_notice_at_correct_offset(notices, template):
    text = f"{' '.join(generate_words(40, 1))}\n# {template.text}.\n{' '.join(generate_words(40, 2))}"
    assert (template.label, 40, 1.0) in [
        (hit["label"], hit["first_word"], hit["score"]) for hit in notices(text)
    ]


def test_edited_notice_scores_lower_and_requires_key_phrases(notices):
    (hit,) = notices(
        BSD.replace("and use", "and any kind of use") + " the following terms are met"
    )
    assert hit["label"] == "bsd" and 0.7 < hit["score"] < 1
    assert (
        notices(
            BSD.replace("are permitted", "are not permitted")
            + " the following conditions are met"
        )
        == []
    )
    assert [
        notice["label"]
        for notice in notices(
            "licensed under the GNU General Public License, version 2"
        )
    ] == ["gpl-2.0"]


def test_index_scan_matches_brute_force():
    rng, templates = Random(2), default_templates()
    index, texts = LicenseIndex(templates), []
    for seed, template in enumerate(t for t in templates * 3 if not t.is_name):
        words = template.text.split()
        for _ in range(seed % 3):
            edit_pos = rng.randrange(len(words))
            words[edit_pos : edit_pos + rng.randint(0, 1)] = generate_words(
                rng.randint(0, 2), seed
            )
        texts.append(
            " ".join([*generate_words(9, seed), *words, *generate_words(9, -seed)])
        )

    def scan_brute_force(words):
        candidates = product(range(len(templates)), range(len(words)))
        overlapping = (
            (n, pos) for n, pos in candidates if words[pos] in index._texts[n]
        )
        return {
            hit[0] for n, pos in overlapping if (hit := index._verify(words, n, pos))
        }

    hashes = licenses._tokenize_words(texts).hashes
    expected = list(map(scan_brute_force, np.split(hashes.values, hashes.bounds[1:-1])))
    results = index.scan(pa.array(texts)).to_pylist()
    assert [
        {hit["label"] for hit in result["licenses"]} for result in results
    ] == expected
    assert sum(map(bool, expected)) > len(texts) / 2


def test_reordered_or_scattered_words_do_not_match_notice(notices):
    words = BSD.split()
    assert notices(" ".join(reversed(words))) == []
    assert notices(f" {' '.join(generate_words(10, 1))} ".join(words)) == []


def test_handles_custom_templates_null_ids_duplicate_rows_conflicting_columns_and_empty_input(
    spark,
):
    index = LicenseIndex([Template("house", "for staff use only")])
    docs = documents(
        spark, [{"doc_id": None, "text": "For staff use only!"}] * 2 + [None]
    )
    scanned_df = scan_licenses(
        docs.withColumns({name: F.lit("mine") for name in ("licenses", "result")}),
        index,
    )
    assert values(scanned_df, "n_words", "licenses.label", "result") == [
        (0, [], "mine"),
        *[(4, ["house"], "mine")] * 2,
    ]
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="must have a word"):
        LicenseIndex([Template("blank", "--")])
