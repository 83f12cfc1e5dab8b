from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa

from wardline.llm import postings
from wardline.llm.frames import checkpoint_and_cleanup

POSTINGS_SCHEMA = "node long, owner long, keys array<long>"


def found(spark, rows):
    postings_df = checkpoint_and_cleanup(
        spark.createDataFrame(rows, POSTINGS_SCHEMA).repartition(5)
    )
    return sorted(
        (row.node, key)
        for row in postings.find_shared_keys(postings_df).collect()
        for key in row["keys"]
    )


def test_shared_keys_match_brute_force(spark, like_a_cluster):
    rng = Random(1)
    min_long = -(2**63)
    max_long = 2**63 - 1
    rows = [
        (n, n // 3, [*rng.choices(range(-4000, 4000), k=n % 9), *[7] * (n % 3 == 0)])
        for n in range(1500)
    ]
    oversized_keys = list(range(3990, postings.POSTINGS_PER_BATCH + 5000))
    rows += [
        (min_long, max_long, [max_long, min_long, min_long]),
        (max_long, min_long, [min_long]),
        (-1, -1, None),
        (-2, -2, oversized_keys),
        rows[5],
    ]
    rows += [(-3, -3, oversized_keys[-2:]), (-4, -2, oversized_keys[-4:])]
    owners_by_key = defaultdict(set)
    for _, owner, keys in rows:
        for key in keys or []:
            owners_by_key[key].add(owner)
    expected = sorted(
        (node, key)
        for node, _, keys in rows
        for key in keys or []
        if len(owners_by_key[key]) > 1
    )
    assert found(spark, rows) == expected

    def split_batches(batches):
        return (
            batch[start : start + 70]
            for batch in batches
            for start in range(0, len(batch), 70)
        )

    postings_df = checkpoint_and_cleanup(
        spark.createDataFrame(rows, POSTINGS_SCHEMA).dropna().repartition(5)
    )
    derived = sorted(
        postings.find_shared_derived_keys(
            postings_df, split_batches, postings=0
        ).collect()
    )
    assert [(node, key) for node, keys in derived for key in keys] == sorted(
        set(expected)
    )
    assert len(derived) == len(dict(expected))


def test_empty_input_or_no_shared_keys_returns_no_rows(spark):
    assert (
        found(spark, [])
        == found(spark, [(1, 1, [5, 5]), (2, 1, [5]), (3, 2, [6])])
        == []
    )


def test_hot_key_is_distributed_across_shards():
    nodes = np.arange(10_000)
    batch = pa.record_batch({"node": nodes, "owner": nodes, "keys": [[7]] * len(nodes)})
    (blocks,) = postings._blocks(iter([batch]), shards=20)
    sizes = [
        postings._decompress_postings(block).shape[1]
        for block in blocks["block"].to_pylist()
    ]
    assert sum(sizes) == 10_000 and max(sizes) < 650
