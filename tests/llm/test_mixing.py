from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_data_dir,
    document_table,
    documents,
    generate_words,
    words_of,
)
from tests.support import largest_task_share, records, values
from wardline.llm.mixing import (
    MixConfig,
    materialize_mix,
    mix_sources,
    apportion_sainte_lague,
)
from wardline.llm.queries import TRAINING_MIX, source_mix


def reference_mixture_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    capped = {}
    while True:
        budget, uncapped = (
            Fraction(3, 2) * sizes.total() - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        shares = {
            source: budget * weights[source] / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        if not (
            over_cap := {
                source: 2 * sizes[source]
                for source in uncapped
                if shares[source] > 2 * sizes[source]
            }
        ):
            return capped | shares
        capped |= over_cap


def generate_documents(count, sources):
    rng = Random(count)
    return [
        {
            "text": " ".join(generate_words(rng.randint(1, 90), n)),
            "source": rng.choice(sources),
        }
        for n in range(count)
    ]


def test_source_totals_are_within_one_block_of_capped_targets(spark, tmp_path):
    rows = generate_documents(900, ["hot"] * 6 + ["Z", "a", "", "é", "😀", "￿", None])
    rows += [{"text": text, "source": "odd"} for text in EDGE_CASE_TEXTS]
    rows += [
        {"text": None, "source": "hollow"},
        {"text": "w " * 400_000, "source": "hot"},
    ]
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        sizes[row["source"]] += len(words_of(row["text"]))
    targets = reference_mixture_targets(sizes)
    results = records(
        source_mix(spark, write_data_dir(tmp_path, documents=document_table(rows))),
        "doc_id",
    )
    for row, result in zip(rows, results, strict=True):
        assert (result["size"], result["source_size"]) == (
            len(words_of(row["text"])),
            sizes[row["source"]],
        )
        assert result["target"] == pytest.approx(
            float(targets[row["source"]]), rel=1e-12
        )
        assert 0 <= result["taken"] <= 2 * result["size"]
        sampled_words[row["source"]] += result["taken"]
    assert all(
        abs(sampled_words[source] - target) <= TRAINING_MIX.block_words
        for source, target in targets.items()
    )


def test_sainte_lague_matches_sequential_allocation(spark):
    rng, rows, expected = Random(1), [], []
    for election in range(60):
        votes = [
            rng.choice([0, 1, 7, 7, 21, rng.randint(1, 5000)])
            for _ in range(rng.randint(1, 12))
        ]
        total_seats, seats = rng.choice([0, 1, 5, 40, 333]), [0] * len(votes)
        for _ in range(total_seats if any(votes) else 0):
            seats[
                max(
                    range(len(votes)),
                    key=lambda n: Fraction(votes[n], 2 * seats[n] + 1),
                )
            ] += 1
        rows += [
            (election, party, count, total_seats) for party, count in enumerate(votes)
        ]
        expected += [(election, party, count) for party, count in enumerate(seats)]
    parties_df = spark.createDataFrame(
        rows, "election long, party long, votes long, house long"
    )
    assert (
        values(
            apportion_sainte_lague(parties_df, ["election"], "party"),
            "election",
            "party",
            "seats",
        )
        == expected
    )


def test_sampled_word_counts_match_allocation_regardless_of_partitioning(
    spark, like_a_cluster, monkeypatch
):
    docs = documents(
        spark, generate_documents(1500, ["hot"] * 8 + ["small", "unnamed", None])
    )
    config = MixConfig(
        {"hot": 3, "small": 1, None: 0.5}, share=0.9, max_epochs=3, shard_words=1000
    )
    mixed_df = mix_sources(docs, config)
    assert largest_task_share(mixed_df) < 0.35
    monkeypatch.setattr("wardline.llm.frames.MAX_BROADCAST_ROWS", 0)
    sampled_words = Counter()
    for row in records(materialize_mix(docs.repartition(5, "text"), config)):
        assert row["n_chars"] == len(row["text"]) and row["source"] != "unnamed"
        sampled_words[row["doc_id"]] += len(words_of(row["text"]))
    assert sampled_words == Counter(dict(values(mixed_df, "doc_id", "taken")))
    assert sampled_words.total() == pytest.approx(
        0.9 * sum(values(mixed_df, "size")), abs=config.block_words
    )


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs = documents(
        spark, [{"doc_id": None, "text": "a b c d", "source": None}] * 4 + [None, ""]
    )
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("size", "taken", "origin", "copies")}
    )
    sampled_df = materialize_mix(
        docs,
        MixConfig([1], share=1.5, max_epochs=2, block_words=4),
        whole_documents=True,
    )
    assert records(sampled_df) == records(docs.where("doc_id IS NULL").limit(1)) * 6


def test_allocation_is_order_independent_for_rows_differing_only_in_extra_columns(
    spark,
):
    def collect_allocations(tag_expr):
        columns = [
            "7L AS doc_id",
            "'web' AS source",
            "'a b c d' AS text",
            f"map('n', nullif({tag_expr}, 3)) AS tags",
        ]
        docs = spark.range(12, numPartitions=1).selectExpr(*columns)
        return {
            row.tags["n"]: row.taken
            for row in mix_sources(
                docs, MixConfig([1], share=0.5, block_words=4)
            ).collect()
        }

    baseline = collect_allocations("id")
    assert sorted(baseline.values()) == [0] * 6 + [4] * 6
    assert collect_allocations("11 - id") == baseline


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert mix_sources(documents(spark, []), TRAINING_MIX).collect() == []
    for kwargs in (
        {"weights": []},
        {"weights": {"a": -1}},
        {"weights": [1], "block_words": 0},
    ):
        with pytest.raises(ValueError, match="out of range"):
            MixConfig(**kwargs)
