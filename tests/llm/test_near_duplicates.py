from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_components,
    documents,
    replace_words,
    generate_words,
)
from tests.support import largest_task_share, physical_plan, records, run_sql, values
from wardline.llm import frames, set_tiles, similar_sets
from wardline.llm.components import connected_components
from wardline.llm.frames import salted_join
from wardline.llm.minhash import SKETCH_COLUMNS, MinHash
from wardline.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from wardline.llm.queries import near_duplicate_documents, get_reference_sql
from wardline.llm.words import split_words


def brute_force(texts):
    sets = {
        n: corpus.shingles(corpus.words_of(corpus.lower_ascii(text)))
        for n, text in enumerate(texts)
    }
    components = reference_components(sets, corpus.similar_pairs(sets))
    return [(n, len(sets[n]), components[n], components[n] == n) for n in sets]


def collect_dedup_results(docs):
    return values(
        find_near_duplicates(docs), "doc_id", "n_shingles", "component_id", "kept"
    )


def test_sample_corpus_matches_exact_similarity_join(spark, data_dir):
    expected = run_sql(data_dir, get_reference_sql("near_duplicate_documents"))
    assert records(near_duplicate_documents(spark, data_dir), "doc_id") == expected
    assert not all(row["kept"] for row in expected)


def test_groups_near_similarity_threshold_match_brute_force(spark, like_a_cluster):
    rng, texts = Random(1), []
    for group in range(12):
        words = generate_words(rng.choice([8, 20, 60, 200]), group)
        for variant in range(25):
            positions = rng.sample(
                range(len(words)), rng.randint(0, len(words) // 25 + 1)
            )
            texts.append(" ".join(replace_words(words, positions, variant)))
    chain = generate_words(700, 99)
    long_doc = generate_words(150_000, 98)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 600, 12)]
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[:130_000]),
        " ".join(long_doc[:100_000] + generate_words(50_000, 97)),
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b  C",
        "a B\nc",
        "a b c d e f g",
        "a b c d e f g h",
        "É x",
        "é x",
    ]
    rng.shuffle(texts)
    assert collect_dedup_results(documents(spark, texts)) == brute_force(texts)


def test_links_similar_sets_when_bucket_representative_is_dissimilar(spark):
    sets = {
        1: range(50, 150),
        2: range(100),
        3: range(5, 105),
        4: range(500, 600),
        5: range(501, 600),
        6: range(30),
    }
    rows = [
        (node, len(shingles), bytes([node]), [7], list(shingles))
        for node, shingles in sets.items()
    ]
    df = spark.createDataFrame(
        rows, f"node long, {SKETCH_COLUMNS}, shingles array<long>"
    )
    components_df = similar_sets.group_similar_sets(
        df, lambda nodes: df.select("node", "shingles"), 75
    )
    assert values(components_df, "node", "component") == [(3, 2), (5, 4)]


def test_twin_nodes_are_grouped_using_only_sets_below_id_cutoff(spark):
    # All sets share a bucket with set 0, which is similar to none of them. Sets 1 and 2 connect only through 1010.
    starts = {0: 900, 1: 0, 2: 20, 3: 500, 4: 505, 5: 500, 1010: 10, 1011: 500}
    rows = [
        (node, 100, start.to_bytes(2), [7], list(range(start, start + 100)))
        for node, start in starts.items()
    ]
    df = (
        spark.createDataFrame(
            rows, f"node long, {SKETCH_COLUMNS}, shingles array<long>"
        )
        .coalesce(2)
        .checkpoint()
    )
    components_df = similar_sets.group_similar_sets(
        df, lambda nodes: df.select("node", "shingles"), 75, twins_below=1000
    )
    expected_twins = [(~4, ~5), (~3, ~5)]
    expected_all = [(2, 1), (4, 3), (5, 3), (1010, 1), (1011, 3)]
    assert values(components_df, "node", "component") == expected_twins + expected_all


def test_group_similar_sets_uses_one_python_worker_per_task(spark, monkeypatch):
    plans = []
    original_materialize = frames.materialize
    monkeypatch.setattr(
        frames,
        "materialize",
        lambda input_df: plans.append(physical_plan(input_df))
        or original_materialize(input_df),
    )
    rows = [
        (node, 100, bytes([start]), [7], list(range(start, start + 100)))
        for node, start in enumerate([200, 0, 5])
    ]
    df = (
        spark.createDataFrame(
            rows, f"node long, {SKETCH_COLUMNS}, shingles array<long>"
        )
        .coalesce(2)
        .checkpoint()
    )
    components_df = similar_sets.group_similar_sets(
        df, lambda nodes: df.select("node", "shingles"), 75
    )
    assert values(components_df, "node", "component") == [(2, 1)]
    assert [
        plan.count("InArrow") for plan in plans if "FlatMapGroupsInArrow" in plan
    ] == [1]


def test_shared_template_does_not_generate_quadratic_candidate_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_confirmed = similar_sets._confirmed
    monkeypatch.setattr(
        similar_sets,
        "_confirmed",
        lambda *args: pair_counts.append(args[0].count()) or original_confirmed(*args),
    )
    texts = [
        " ".join(generate_words(100, 0) + generate_words(5 + n % 40, n + 1))
        for n in range(1200)
    ]
    assert collect_dedup_results(documents(spark, texts)) == brute_force(texts)
    assert sum(pair_counts) < 10 * len(texts)


@pytest.fixture
def sets_in_tiles(spark, monkeypatch):
    """Return an accumulator that counts the sets shuffled into tiles."""
    set_count = spark.sparkContext.accumulator(0)
    original_links = set_tiles._links
    monkeypatch.setattr(
        set_tiles,
        "_links",
        lambda tile, percent: set_count.add(len(tile)) or original_links(tile, percent),
    )
    return set_count


@pytest.mark.parametrize("block_sets", [1024, 64])
def test_templated_documents_match_brute_force_without_shuffling_all_pairs(
    spark, monkeypatch, sets_in_tiles, block_sets
):
    monkeypatch.setattr(set_tiles, "BLOCK_SETS", block_sets)
    rng = Random(4)
    template = list(enumerate(generate_words(200, 0)))
    texts = [
        " ".join(
            word + rng.choice("1234") if n % 12 == 5 else word for n, word in template
        )
        for _ in range(600)
    ]
    expected = brute_force(texts)
    assert collect_dedup_results(documents(spark, texts)) == expected
    assert 20 < sum(not is_kept for *_, is_kept in expected) < 580
    n_blocks = len(texts) // block_sets + 1
    assert 0 < sets_in_tiles.value <= 2 * n_blocks * len(texts)


def test_non_duplicates_sharing_a_template_are_pruned_before_tiling(
    spark, monkeypatch, sets_in_tiles
):
    monkeypatch.setattr(set_tiles, "BLOCK_SETS", 16)
    texts = [
        " ".join(generate_words(100, 0) + generate_words(20, n + 1)) for n in range(400)
    ]
    assert all(
        is_kept for *_, is_kept in collect_dedup_results(documents(spark, texts))
    )
    assert sets_in_tiles.value == 0


@pytest.mark.parametrize("size", [8, 60, 2000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    minhash, texts = MinHash(shingle_words=1), []
    for seed in range(300):
        words = [f"{seed}-{n}" for n in range(size)]
        texts += [" ".join(words), " ".join(words[: size * 3 // 4])]
    words = split_words(pa.array(texts)).hashes
    sets = minhash.shingle_sets(words.values, words.bounds[:-1], words.lengths)
    signatures = minhash.signatures(sets)
    buckets = np.array(minhash.sketches(sets)["buckets"].to_pylist())
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.75, abs=0.01)
    assert (buckets[::2] == buckets[1::2]).any(axis=1).all()


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    text_a = " ".join(generate_words(40, 1))
    text_b = " ".join(generate_words(40, 2))
    rows = [
        (None, text_a),
        (None, text_a),
        (3, text_a),
        (3, text_a),
        (5, text_a),
        (5, text_b),
        (8, text_b),
        (9, None),
        (9, None),
    ]
    docs = documents(
        spark,
        [{"doc_id": doc_id, "text": text, "source": None} for doc_id, text in rows],
    )
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("kept", "node", "count", "_salt", "_given_0")}
    )
    assert collect_dedup_results(docs) == [
        *[(None, 36, None, True)] * 2,
        *[(3, 36, 3, True)] * 2,
        *[(5, 36, 3, False)] * 2,
        (8, 36, 3, False),
        *[(9, 0, 9, True)] * 2,
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id", "kept") == [
        (None, "mine"),
        (None, "mine"),
        (3, "mine"),
        (9, "mine"),
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_deduplicates_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr("wardline.operators.joins.MAX_BROADCAST_ROWS", 0)
    texts = [
        " ".join(replace_words(generate_words(100, n // 2), {50}, n)) for n in range(6)
    ]
    assert values(drop_near_duplicates(documents(spark, texts)), "doc_id") == [0, 2, 4]


def test_connected_components_on_path_star_and_random_graphs(spark, like_a_cluster):
    rng = Random(3)
    path = rng.sample(range(1000), 1000)
    edges = [
        *zip(path, path[1:]),
        *((n, n + 1) for n in range(1000, 1500)),
        *((9999, n) for n in range(2000, 5000)),
    ]
    edges += [(rng.randrange(-900, 0), rng.randrange(-900, 0)) for _ in range(500)]
    edges_df = spark.createDataFrame(
        [*rng.sample(edges, len(edges)), (None, 4), (7, 7)], "a long, b long"
    )
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual = values(connected_components(edges_df), "node", "component")
    assert actual == sorted(
        (node, component) for node, component in expected.items() if node != component
    )


def test_salted_join_spreads_skewed_key_across_tasks(spark, like_a_cluster):
    df = spark.range(60_000).selectExpr("id", "if(id % 3 < 2, -1, id) AS key")
    joined_df = salted_join(
        df, df.groupBy("key").agg(F.count("*").alias("members")), "key", "id"
    )
    assert joined_df.count() == 60_000
    assert largest_task_share(joined_df) < 0.35
