import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import reference_components, write_data_dir
from tests.support import records, run_sql, values
from wardline.llm import pivots
from wardline.llm.pivots import PivotIndex, find_similar_vectors, estimate_link_recall
from wardline.llm.queries import near_duplicate_embeddings, get_reference_sql

SCHEMA = pa.schema(
    {"vec_id": "int64", "embedding": pa.list_(pa.float32()), "label": "int32"}
)
COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def embedding_table(vectors, labels):
    return pa.table(
        [range(len(vectors)), vectors.astype(np.float32).tolist(), labels], SCHEMA
    )


def brute_force(vectors):
    normalized = l2_normalize(vectors.astype(np.float32).astype(np.float64))
    return (normalized @ normalized.T >= 0.93) & ~np.eye(len(normalized), dtype=bool)


def test_synthetic_near_duplicates_match_exact_join(spark, tmp_path):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(150, 64)))
    vectors = np.vstack(
        [
            base,
            7 * vectors_at_cosine(base, 0.9301, rng),
            vectors_at_cosine(base, 0.9299, rng),
            base[:20],
            base[:20],
        ]
    )
    labels = [n % 3 for n in range(470)] + [5] * 20
    input_dir = write_data_dir(tmp_path, embeddings=embedding_table(vectors, labels))
    expected = run_sql(input_dir, get_reference_sql("near_duplicate_embeddings"))
    assert records(near_duplicate_embeddings(spark, input_dir), "vec_id") == expected
    assert sum(row["n_links"] for row in expected) >= 2 * 190


@pytest.mark.parametrize(
    ("dimensions", "lean"), [(8, 0), (64, 0), (256, 1.2), (256, 1.6)]
)
def test_link_recall_near_similarity_threshold(spark, tmp_path, dimensions, lean):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.normal(size=(1500, dimensions)) + lean)
    vectors = np.vstack([base, vectors_at_cosine(base, 0.931, rng)])
    embeddings_df = spark.read.parquet(
        write_data_dir(tmp_path, embeddings=embedding_table(vectors, [0] * 3000))
    )
    result_df = find_similar_vectors(embeddings_df)
    counts = np.array(values(result_df, "vec_id", "n_links"))[:, 1]
    exact_counts = brute_force(vectors).sum(axis=1)
    assert (counts <= exact_counts).all()
    assert counts.sum() >= 0.95 * exact_counts.sum()
    assert (
        estimate_link_recall(
            embeddings_df, result_df, PivotIndex(block_rows=900), every=2
        )
        == counts[::2].sum() / exact_counts[::2].sum()
    )


@pytest.mark.parametrize(("topics", "most_candidates"), [(1, 0.02), (4, 0.1)])
def test_index_stays_selective_for_anisotropic_vectors(topics, most_candidates):
    rng = np.random.default_rng(5)
    index = PivotIndex()
    topic_means = 1.6 * rng.choice([-1, 1], size=(topics, 256))
    sample, queries, unrelated = (
        l2_normalize(rng.normal(size=(1200, 256)) + rng.choice(topic_means, 1200))
        for _ in range(3)
    )
    assert np.quantile(queries @ unrelated[0], 1 - 0.5 / topics) == pytest.approx(
        0.72, abs=0.04
    )
    fitted = pivots._fit_pivots_for_dimension(sample, index)

    def candidate_rate(targets):
        nearest_pivots = [
            pivots._find_nearest_neighbors(
                vectors - fitted.centre, fitted.points, index.nearest
            )
            for vectors in (queries, targets)
        ]
        shared = nearest_pivots[0][:, :, None] == nearest_pivots[1][:, None, :]
        in_same_list = shared[:, : fitted.lists, : fitted.lists].any(axis=(1, 2))
        return (in_same_list & (shared.sum(axis=(1, 2)) >= fitted.min_shared)).mean()

    assert len(fitted.points) >= 600
    assert (
        candidate_rate(vectors_at_cosine(queries, 0.931, rng)) >= 0.98
        and candidate_rate(unrelated) <= most_candidates
    )


def test_high_dimensional_outlier_does_not_change_pivots(spark):
    rows = [
        (n.to_bytes(2), row)
        for n, row in enumerate(
            np.random.default_rng(6).normal(size=(900, 64)).tolist()
        )
    ]
    fitted = [
        pivots._fit_pivots(
            spark.createDataFrame(input_rows, ["identity", "vector"]),
            len(input_rows),
            PivotIndex(),
        )
        for input_rows in (rows, [*rows, (b"long", [1.0] * 500_000)])
    ]
    assert list(fitted[1]) == [64] and len(fitted[1][64].points) > 90
    assert np.array_equal(fitted[0][64].points, fitted[1][64].points)


def test_dense_cluster_split_into_blocks_counts_each_link_once(spark, like_a_cluster):
    rng = np.random.default_rng(3)
    background = l2_normalize(rng.normal(size=(300, 64)))
    cluster = vectors_at_cosine(np.repeat(background[:1], 250, axis=0), 0.966, rng)
    vectors = rng.permutation(
        np.vstack([background, cluster, np.repeat(cluster[:2], 40, axis=0)])
    )
    links = brute_force(vectors)
    component_ids = reference_components(
        range(len(vectors)), np.argwhere(links).tolist()
    )
    embeddings_df = spark.createDataFrame(embedding_table(vectors, [1] * len(vectors)))
    actual = values(
        find_similar_vectors(embeddings_df, PivotIndex(block_rows=64)), *COLUMNS
    )
    assert actual == [
        (n, links[n].sum(), component_ids[n], component_ids[n] == n)
        for n in component_ids
    ]


def test_handles_invalid_vectors_null_ids_duplicates_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (None, [1.0, 2.0], 1),
        (22, [1.0, 2.0, 0.0], 1),
    ]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    result_df = find_similar_vectors(
        embeddings_df.withColumns(
            {name: F.lit("mine") for name in ("vector", "kept", "identity")}
        )
    )
    singletons = [(n, 0, n, True) for n in (None, *range(12), 20, 21, 22)]
    assert values(result_df, *COLUMNS) == [
        *singletons,
        *[(30, 3, 30, True)] * 2,
        (31, 3, 30, False),
        (32, 3, 30, False),
    ]
    assert find_similar_vectors(embeddings_df.where("false")).collect() == []
