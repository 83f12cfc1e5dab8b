"""Test the optimizations that keep form model runtime, shuffle volume and memory proportional to input size."""

import re
import time
from collections import Counter

import pytest

from tests.support import table, values
from wardline.operators import joins
from wardline.operators.ordering import with_random_rank
from wardline.operators.sampling import stratified_split
from wardline.session import materialize


@pytest.fixture
def few_forms(spark):
    return table(
        spark,
        "labelled_forms",
        *[{}, {"edad": 90, "target": "Alta", "disease_target": "traumatismo"}] * 30,
    )


def test_stratified_split_keeps_nearly_all_rows_in_original_partitions(spark):
    df = spark.range(50_000, numPartitions=5).selectExpr(
        "id", "id % 3 AS label", "spark_partition_id() AS task"
    )
    split_df = materialize(stratified_split(materialize(df), "label", "id"))
    assert (
        split_df.count() == 50_000
        and split_df.where("task != spark_partition_id()").count() < 500
    )


@pytest.mark.parametrize(
    ("limit", "broadcast_rows"), [(0, 1_000_000), (7, 1_000_000), (5000, 0)]
)
def test_stratified_split_matches_full_ranking(
    spark, monkeypatch, limit, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    label_expr = (
        "CASE WHEN id < 4 THEN 'rare' WHEN id < 20001 THEN 'common' END AS label"
    )
    df = spark.range(30_000).selectExpr(
        "if(id % 50 = 0, NULL, id div 3) AS id", label_expr
    )

    def get_expected_split(rank, total):
        sample_size = min(total, limit or total)
        holdout_size = (sample_size * 15 + 50) // 100
        return ["test", "val", "train", "unused"][
            sum(rank > end for end in (holdout_size, 2 * holdout_size, sample_size))
        ]

    ranked = values(
        with_random_rank(df, ["label"], "id", 42, "split"),
        "id",
        "label",
        "rank",
        "rank_total",
    )
    actual = values(
        stratified_split(df, "label", "id", 42, limit), "id", "label", "split"
    )
    assert Counter(actual) == Counter(
        (*row[:2], get_expected_split(*row[2:])) for row in ranked
    )
