"""Test the generic operators against brute-force results, using skewed data and cluster-like partitioning."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import at, largest_task_share, records, values
from wardline.operators import paging
from wardline.operators.dedup import deduplicate
from wardline.operators.groups import (
    first_per_key,
    latest_per_key,
    with_group_aggregates,
)
from wardline.operators.joins import salted_join
from wardline.operators.metrics import (
    chi_squared,
    compute_class_metrics,
    confusion_matrix,
)
from wardline.operators.ordering import number_rows, with_random_rank, with_running_sums
from wardline.operators.sampling import stratified_folds, stratified_split
from wardline.operators.throttle import throttle

pytestmark = pytest.mark.usefixtures("like_a_cluster")

_rng = random.Random(7)
ROWS = [
    (n, _rng.choice(["hot"] * 6 + [None, "", f"k{n % 40}"]), _rng.randrange(5))
    for n in range(2000)
]


@pytest.fixture
def skewed(spark):
    return spark.createDataFrame(ROWS, "id bigint, key string, amount int")


def test_number_rows_is_consecutive_across_partitions(skewed):
    numbered_df, total = number_rows(skewed, [F.desc("amount"), "id"], "n", after=2**40)
    expected = sorted(ROWS, key=lambda row: (-row[2], row[0]))
    assert total == len(ROWS)
    assert values(numbered_df, "n", "id") == [
        (2**40 + n, row[0]) for n, row in enumerate(expected, start=1)
    ]
    assert largest_task_share(numbered_df) < 0.3


def test_number_rows_handles_empty_input(skewed):
    numbered_df, total = number_rows(skewed.where("id < 0"), ["id"], "n")
    assert (numbered_df.count(), total) == (0, 0)


def test_running_sums_carry_across_hot_key_partitions(skewed):
    sums, expected = Counter(), []
    for row_id, key, amount in ROWS:
        sums[key] += amount
        expected.append((row_id, key, sums[key]))
    result_df = with_running_sums(skewed, ["key"], ["id"], spent=F.col("amount"))
    assert values(result_df, "id", "spent", "spent_total") == [
        (n, spent, sums[key]) for n, key, spent in expected
    ]
    assert largest_task_share(result_df) < 0.5


def test_group_aggregates_are_added_to_every_row_without_partition_skew(skewed):
    sizes = Counter(key for _, key, _ in ROWS)
    result_df = with_group_aggregates(
        skewed, ["key"], ["id"], F.count("*").alias("size")
    )
    assert values(result_df, "id", "size") == [
        (row_id, sizes[key]) for row_id, key, _ in ROWS
    ]
    assert largest_task_share(result_df) < 0.35


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("k1", 2), (None, 3), ("unused", 4)], "key string, extra int"
    )
    expected = records(skewed.join(lookup_df, "key", how), "id")
    assert records(salted_join(skewed, lookup_df, "key", ["id"], how), "id") == expected
    assert (
        records(salted_join(skewed, lookup_df, "key", ["id"], how, hot={}), "id")
        == expected
    )


def test_first_and_latest_per_key_keep_whole_rows(spark):
    df = spark.createDataFrame(
        [("k", 1, "a"), ("k", 2, None), (None, 3, "b")],
        "key string, at int, text string",
    )
    assert values(first_per_key(df, ["key"], ["at"]), "at", "text") == [
        (1, "a"),
        (3, "b"),
    ]
    assert values(latest_per_key(df, ["key"], ["at"]), "at", "text") == [
        (2, None),
        (3, "b"),
    ]


@pytest.mark.parametrize(
    ("keys", "policy", "kept"),
    [
        (["a"], "first_wins", [1, 2, 5]),
        (["a"], "last_wins", [3, 4, 5]),
        (["a"], "error", [5]),
        (["a", "b"], "first_wins", [1, 2, 3, 5]),
        (["absent"], "error", [1, 2, 3, 4, 5]),
    ],
)
def test_dedup_policies(spark, keys, policy, kept):
    rows = [(1, "x", 1), (2, None, 1), (3, "x", 2), (4, None, 1), (5, "X", 1)]
    result_df = deduplicate(
        spark.createDataFrame(rows, "id int, a string, b int"), keys, ["id"], policy
    )
    assert values(result_df.where("kept AND reject_reason IS NULL"), "id") == kept
    assert set(values(result_df.where("NOT kept"), "reject_reason")) <= {
        "duplicate_key:" + "+".join(keys)
    }


def test_top_k_and_deep_pagination_return_same_page(skewed, monkeypatch):
    expected = [(position, 2000 - position) for position in range(301, 321)]
    assert (
        values(paging.take_page(skewed, [F.desc("id")], 20, 300), "position", "id")
        == expected
    )
    assert (
        values(
            paging.paginate(skewed, [F.desc("id")], page=16, page_size=20),
            "position",
            "id",
        )
        == expected
    )
    monkeypatch.setattr(paging, "_TOP_K_DEPTH", 100)
    assert (
        values(paging.take_page(skewed, [F.desc("id")], 20, 300), "position", "id")
        == expected
    )


@pytest.mark.parametrize(("limit", "offset"), [(0, 0), (501, 0), (10, -1)])
def test_take_page_rejects_invalid_limit_or_offset(skewed, limit, offset):
    with pytest.raises(ValueError):
        paging.take_page(skewed, [F.asc("id")], limit, offset)


def test_random_ranks_form_a_permutation_per_key(skewed):
    ranks = defaultdict(list)
    for key, rank in values(
        with_random_rank(skewed, ["key"], "id", 1, "test"), "key", "rank"
    ):
        ranks[key].append(rank)
    assert ranks == {
        key: list(range(1, size + 1))
        for key, size in Counter(row[1] for row in ROWS).items()
    }


def test_stratified_split_is_exact_seeded_and_independent_of_partitioning(skewed):
    split = values(stratified_split(skewed, "key", "id"), "id", "key", "split")
    counts = Counter(row[1:] for row in split)
    for key, size in Counter(row[1] for row in ROWS).items():
        assert (
            counts[key, "test"] == counts[key, "val"] == math.floor(size * 3 / 20 + 0.5)
        )
    assert split == values(
        stratified_split(skewed.repartition(3), "key", "id"), "id", "key", "split"
    )
    assert split != values(
        stratified_split(skewed, "key", "id", seed=1), "id", "key", "split"
    )
    test_ids = [row[0] for row in split if row[2] == "test"]
    assert sum(test_ids) / len(test_ids) == pytest.approx(1000, abs=120)


def test_stratified_split_marks_rows_over_limit_as_unused(skewed):
    split_df = stratified_split(skewed.where("key = 'hot'"), "key", "id", limit=10)
    assert Counter(values(split_df, "split")) == {
        "train": 6,
        "val": 2,
        "test": 2,
        "unused": split_df.count() - 10,
    }


def test_stratified_folds_are_balanced_and_exclude_test_rows(skewed):
    folds_df = stratified_folds(skewed, "key", "id", folds=4)
    assert values(folds_df, "id", "split") == values(
        stratified_split(skewed, "key", "id"), "id", "split"
    )
    assert folds_df.where("(fold IS NULL) != (split = 'test')").isEmpty()
    sizes = Counter(values(folds_df, "key", "fold"))
    for key in {row[1] for row in ROWS}:
        fold_sizes = [sizes[key, fold] for fold in (1, 2, 3, 4)]
        assert max(fold_sizes) - min(fold_sizes) <= 1


@pytest.mark.parametrize(
    ("span", "period", "slice_size"),
    [
        (100_000, 600, 25),
        (3000, 600, 60),
        (100_000, 7, 110),
        (500, 600, 70),
        (20, 3, 1),
        (3000, 600, 5000),
    ],
)
def test_throttle_matches_sequential_scan(spark, span, period, slice_size):
    rng = random.Random(span + period)
    keys = ["it's hot"] * 5 + [None] * 2 + ["a", "z"]
    events = [
        (n, rng.choice(keys), at(seconds=rng.randrange(span))) for n in range(1500)
    ]
    expected, last_emitted = [], {}
    for event_id, key, ts in sorted(events, key=lambda event: (event[2], event[0])):
        if key in last_emitted and ts < last_emitted[key]["emitted_at"] + timedelta(
            seconds=period
        ):
            last_emitted[key] |= {
                "last_seen_at": ts,
                "suppressed": last_emitted[key]["suppressed"] + 1,
            }
        else:
            last_emitted[key] = {
                "id": event_id,
                "key": key,
                "emitted_at": ts,
                "last_seen_at": ts,
                "suppressed": 0,
            }
            expected.append(last_emitted[key])
        last_emitted[key]["last_event_id"] = event_id
    events_df = spark.createDataFrame(events, "id bigint, key string, ts timestamp")
    emitted_df = throttle(
        events_df, ["key"], "ts", "id", timedelta(seconds=period), slice_size
    )
    assert records(emitted_df, "id") == sorted(expected, key=lambda row: row["id"])


def test_class_metrics_use_zero_filled_confusion_matrix(spark):
    pairs = [("a", "a")] * 3 + [
        ("a", "b"),
        ("b", "b"),
        ("b", "a"),
        ("unlisted", "a"),
        (None, "a"),
    ]
    matrix_df = confusion_matrix(
        spark.createDataFrame(pairs, "real string, guess string"),
        "real",
        "guess",
        "abc",
    )
    a, b, c = records(compute_class_metrics(matrix_df, "abc"), "label")
    assert (a["rows"], a["predicted_counts"], b["predicted_counts"], c["support"]) == (
        8,
        [3, 1, 0],
        [1, 1, 0],
        0,
    )
    assert (a["precision"], b["recall"], c["f1"]) == (0.75, 0.5, 0)
    assert (a["accuracy"], a["f1_macro"], a["f1_weighted"]) == pytest.approx(
        (4 / 6, 1.25 / 3, 4 / 6)
    )


def test_chi_squared_includes_empty_cells(spark):
    rows = (
        [("sparse", 0, "x")] * 6
        + [("sparse", 1, "y")] * 3
        + [("sparse", 2, label) for label in "xyy"]
    )
    rows += [("even", hour, label) for hour in (0, 1) for label in "xy"] + [
        ("flat", 0, "x"),
        ("flat", 1, "x"),
    ]
    df = spark.createDataFrame(rows, "name string, hour int, label string")
    even, flat, sparse = records(chi_squared(df, "hour", "label", by=["name"]), "name")
    cells = [(6, 3.5), (0, 2.5), (0, 1.75), (3, 1.25), (1, 1.75), (2, 1.25)]
    statistic = sum(
        (observed - expected) ** 2 / expected for observed, expected in cells
    )
    assert (sparse["chi2"], sparse["dof"]) == (pytest.approx(statistic), 2)
    assert sparse["p_value"] == pytest.approx(math.exp(-statistic / 2))
    assert sparse["cramers_v"] == pytest.approx(math.sqrt(statistic / 12))
    assert (even["chi2"], even["dof"], even["p_value"]) == (0, 1, 1)
    assert (flat["chi2"], flat["dof"], flat["p_value"], flat["cramers_v"]) == (
        0,
        0,
        1,
        0,
    )
