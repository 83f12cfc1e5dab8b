"""Test reading CSV text, JSON bodies and folders. The malformed files and personal data are synthetic."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.odd_rows import WEB_FORMS
from tests.support import csv_file, records, table, values
from wardline.functions.json_text import is_json_object
from wardline.operators.validation import validate
from wardline.sources import landing, web_forms
from wardline.sources.synthetic import CODE_SHARES, generate_synthetic_forms
from wardline.vocabulary import CODES


def split_by_hand(text):
    """Parse CSV text into records one character at a time; return ``None`` on an unterminated quote."""
    rows = []
    fields = [""]
    state = "start"
    position = 0
    line_start = 0
    while position <= len(text):
        char = text[position : position + 1]
        pair = text[position : position + 2]
        step = 1
        if state == "quoted" and not char:
            return None
        if state == "quoted" and (char != '"' or pair == '""'):
            fields[-1], step = fields[-1] + char, 2 if char == '"' else 1
        elif char == '"' and state != "plain":
            state = "quoted" if state == "start" else "plain"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char in ("", "\n") or pair == "\r\n":
            rows += [fields] * (position > line_start)
            step = 2 if char == "\r" else 1
            fields = [""]
            state = "start"
            line_start = position + step
        else:
            fields[-1], state = fields[-1] + char, "plain"
        position += step
    return rows


def test_csv_parser_matches_reference_parser_on_random_input(spark):
    rng = random.Random(3)
    tokens = ['"', '"', '""', ",", ",", "\n", "\r\n", "\r", "x", "é ", "\\"]
    texts = [
        "a,b,c\n" + "".join(rng.choices(tokens, k=rng.randrange(14)))
        for _ in range(3000)
    ]
    files_df = table(
        spark, "landing_files", *({"content": text.encode()} for text in texts), first=0
    )
    rejected_keys, expected = [], []
    for file_index, parsed in enumerate(map(split_by_hand, texts)):
        key = f"patients/{file_index}.csv"
        if parsed is None or max(map(len, parsed)) > 3:
            rejected_keys.append(key)
        else:
            expected += [
                (key, n, *(cell or None for cell in [*row, "", ""][:3]))
                for n, row in enumerate(parsed[1:])
            ]
    assert values(
        landing.validate_csv_files(files_df).where("reason = 'parser'"), "file_key"
    ) == sorted(rejected_keys)
    assert values(
        landing.parse(files_df, "abc"), "file_key", "row_index", *"abc"
    ) == sorted(expected)
    assert min(len(rejected_keys), len(expected)) > 500


def test_large_file_is_fully_parsed_and_distributed_across_partitions(
    spark, like_a_cluster
):
    note = 'a "quote",\r\n' * 100_000
    content = (
        'edad,motivo\n0,"'
        + note.replace('"', '""')
        + '"\n'
        + "".join(f"{n},\n" for n in range(1, 50_000))
    )
    parsed_df = landing.parse(
        table(spark, "landing_files", {"content": content.encode()})
    )
    rows = records(parsed_df.withColumn("task", F.spark_partition_id()), "row_index")
    assert [row["edad"] for row in rows] == [str(n) for n in range(50_000)]
    assert rows[0]["motivo"] == note
    assert len({row["task"] for row in rows}) > 4


def test_read_landing_folder_returns_relative_keys_and_keeps_empty_files(
    spark, tmp_path
):
    path = tmp_path / "zona 1" / "patients" / "centro ñ" / "envío 100%.csv"
    path.parent.mkdir(parents=True)
    path.write_bytes(csv_file({}))
    path.with_name("vacío +1%.csv").touch()
    assert values(
        landing.read_landing_folder(spark, str(tmp_path / "zona 1")),
        "file_key",
        "content",
    ) == [
        ("patients/centro ñ/envío 100%.csv", csv_file({})),
        ("patients/centro ñ/vacío +1%.csv", b""),
    ]


def parse_object_or_none(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def test_malformed_json_detection_matches_python_parser(spark):
    rng = random.Random(5)
    valid_json = (
        '{"a": [1, {"b": null}], "unused": "x\\n", "c": -2.5e3, "d": {"e": true}}'
    )
    texts = [valid_json[:end] for end in range(len(valid_json) + 1)]
    for _ in range(3000):
        pos = rng.randrange(len(valid_json) + 1)
        texts.append(
            valid_json[:pos]
            + rng.choice(['"', "", *"{}[],:\\ 0x\t"])
            + valid_json[pos + rng.randrange(3) :]
        )
    df = spark.createDataFrame([(text,) for text in texts], "text string").withColumn(
        "ok", is_json_object("text")
    )
    assert values(df.where("ok"), "text") == sorted(
        text for text in texts if parse_object_or_none(text) is not None
    )


def test_raw_documents_preserve_all_keys_and_values(spark):
    bodies = [
        '{"b": 1, "a": {"y": [null], "x": "\\u00f1"}, "b": null, "😀": 0, "ｚ": 0.1, "": ""}'
    ]
    bodies += [
        '{"hora_envio": 3, "hora_envio": null}',
        '{"n": {"k": 1, "k": 2}}',
        '{"big": 1' + "0" * 50 + "1}",
    ]
    bodies += [
        '{"a": "[1]", "b": "\\"", "c": "5", "d": 1e400, "e": "\\\\", "f": 12345678.5}'
    ]
    requests_df = table(
        spark, "web_forms", *WEB_FORMS, *({"body": body} for body in bodies)
    ).distinct()
    forms_by_id = {
        row["correlation_id"]: parse_object_or_none(row["body"])
        for row in records(requests_df)
    }
    archived = records(web_forms.raw_documents(requests_df))
    assert {row["correlation_id"] for row in archived} == {
        key for key, form in forms_by_id.items() if form is not None
    }
    for row in archived:
        form = forms_by_id[row["correlation_id"]]
        assert row["hour_filled"] == (form.get("hora_envio") is None)
        expected = form | {"hora_envio": 12} if row["hour_filled"] else form
        assert json.loads(row["document"]) == expected
        assert (
            list(json.loads(row["document"])) == row["field_names"] == sorted(expected)
        )
        assert "\\u00" not in row["document"]
        assert row["raw_key"] == f"online/2026/03/01/{row['correlation_id']}.json"


def test_synthetic_forms_are_valid_reproducible_and_match_expected_distributions(
    spark, rules
):
    forms_df = generate_synthetic_forms(spark, 20_000)
    rows = records(forms_df, "form_id")
    assert (
        validate(forms_df, rules).where("NOT is_valid OR size(warnings) > 0").isEmpty()
    )
    assert (
        records(generate_synthetic_forms(spark, 50), "form_id")
        == rows[:50]
        != records(generate_synthetic_forms(spark, 50, seed=1))
    )
    for field, shares in CODE_SHARES.items():
        counts = Counter(row[field] for row in rows)
        assert [counts[code] / len(rows) for code in CODES[field]] == pytest.approx(
            shares, abs=0.015
        )
    assert sum(row["intensidad_dolor"] == 0 for row in rows) / len(
        rows
    ) == pytest.approx(0.25, abs=0.015)
    assert sum(row["edad"] >= 86 for row in rows) / len(rows) == pytest.approx(
        0.20, abs=0.015
    )
    assert forms_df.agg(F.stddev("altura_cm")).first()[0] == pytest.approx(10, abs=0.5)
