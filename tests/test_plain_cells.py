"""Test that already-clean values take a fast path that gives the same results as the general path."""

import math
from itertools import product

from pyspark.sql import functions as F

from wardline.functions import cells, normalize, probabilities
from wardline.sources.tables import DISEASE_PROBABILITIES_TYPE


def computed(spark, dtype, inputs, expr):
    return [
        row[0]
        for row in spark.createDataFrame([(cell,) for cell in inputs], f"x {dtype}")
        .select(expr)
        .collect()
    ]


def test_plain_integers_skip_regex_parsing(spark, monkeypatch):
    fast_path_cases = {"0": 0, "007": 7, "999999999": 999_999_999, "": None, None: None}
    regex_cases = {
        "9999999999": 9_999_999_999,
        " 7.9 ": 7,
        "-3": -3,
        "1e3": None,
        "7d": None,
        "\u0663": None,
    }
    assert computed(spark, "string", regex_cases, cells.whole_number("x")) == list(
        regex_cases.values()
    )
    monkeypatch.setattr(cells, "_NUMBER", "((never))")
    assert computed(spark, "string", fast_path_cases, cells.whole_number("x")) == list(
        fast_path_cases.values()
    )


def test_condition_normalization_ignores_leading_whitespace(spark):
    items = ["diabetes", "asma_epoc", "ninguna", "cardiopatía", "", None]
    arrays = [list(combo) for size in range(4) for combo in product(items, repeat=size)]
    padded = [[f" {item}" for item in combo] for combo in arrays]
    normalized_col = normalize.conditions(F.col("x"))
    expected = computed(spark, "array<string>", padded, normalized_col)
    assert computed(spark, "array<string>", [None, *arrays], normalized_col) == [
        [],
        *expected,
    ]


def test_short_clean_arrays_skip_interpreted_functions(spark, monkeypatch):
    for module in (normalize, probabilities):
        monkeypatch.setattr(module, "let", lambda value, body: F.lit(None))
    arrays = [["ninguna"], ["diabetes", "asma_epoc"]]
    assert (
        computed(spark, "array<string>", arrays, normalize.conditions(F.col("x")))
        == arrays
    )
    entries = [
        [("traumatismo", 1.0)],
        [(None, 1.0)],
        [("traumatismo", math.nan)],
        [None],
        None,
    ]
    actual = computed(
        spark,
        DISEASE_PROBABILITIES_TYPE,
        entries,
        probabilities.differential(F.col("x")),
    )
    assert actual == [entries[0], [], [], [], []]
