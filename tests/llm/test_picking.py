import pytest
from pyspark.sql import functions as F

from tests.support import values
from wardline.llm.picking import split_by_ids


def count_shuffled_text_rows(plan):
    """Count the shuffle records written by an executed plan's exchanges that carry a ``text`` column."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_text_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_text_rows(plan.plan())
    child_total = sum(
        count_shuffled_text_rows(plan.children().apply(n))
        for n in range(plan.children().size())
    )
    shuffles_text = (
        plan.nodeName() == "Exchange" and "text" in plan.schema().fieldNames()
    )
    return child_total + (
        plan.metrics().apply("shuffleRecordsWritten").value() if shuffles_text else 0
    )


@pytest.mark.parametrize(
    ("max_ids", "max_bits", "most_shuffled"),
    [(10**6, 2**29, 0), (0, 2**29, 3000), (0, 2**13, 7000), (0, 2**10, 20_000)],
    ids=["broadcast", "sparse bitmap", "full bitmap", "no bitmap"],
)
def test_all_strategies_return_same_split_with_bounded_shuffle(
    spark, like_a_cluster, monkeypatch, tmp_path, max_ids, max_bits, most_shuffled
):
    monkeypatch.setattr("wardline.operators.joins.MAX_BROADCAST_ROWS", max_ids)
    monkeypatch.setattr("wardline.llm.picking.MAX_BITMAP_BITS", max_bits)
    id_range = range(-10_000, 20_000)
    path = str(tmp_path / "rows")
    df = spark.range(id_range.start, id_range.stop)
    df.selectExpr(
        "if(id < 10000, int(id), NULL) AS doc_id", "string(id) AS text"
    ).write.parquet(path)
    target_ids = {doc_id for doc_id in id_range if doc_id < 10_000 and doc_id % 10 == 3}
    ids_df = spark.createDataFrame(
        [(doc_id,) for doc_id in (*target_ids, 3, None, 2**62)], "doc_id long"
    )

    matched_df, unmatched_df = split_by_ids(spark.read.parquet(path), ids_df)
    union_df = matched_df.withColumn("listed", F.lit(True)).unionByName(
        unmatched_df.withColumn("listed", F.lit(False))
    )
    assert sorted((int(row.text), row.listed) for row in union_df.collect()) == [
        (n, n in target_ids) for n in id_range
    ]
    assert (
        most_shuffled / 2
        <= count_shuffled_text_rows(union_df._jdf.queryExecution().executedPlan())
        <= most_shuffled
    )


def test_matches_on_all_key_columns_and_empty_ids_match_nothing(spark, monkeypatch):
    monkeypatch.setattr("wardline.operators.joins.MAX_BROADCAST_ROWS", 0)
    df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (1, "b"), (1, None), (2, "a")],
        "page_id long, digest string",
    )
    matched_df, unmatched_df = split_by_ids(
        df, spark.createDataFrame([(1, "a"), (1, None)], df.schema)
    )
    assert values(matched_df, *df.columns) == [(1, "a"), (1, "a")]
    assert values(unmatched_df, *df.columns) == [(1, None), (1, "b"), (2, "a")]
    assert [split_df.count() for split_df in split_by_ids(df, df.limit(0))] == [0, 5]
