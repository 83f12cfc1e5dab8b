"""Test the conversation trie against brute-force prefix enumeration. All chat turns are synthetic."""

import hashlib
from collections import defaultdict
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import largest_task_share, records, values
from wardline.llm.digests import digest_ids
from wardline.llm.prefix_trie import build_prefix_trie
from wardline.llm.radix_tree import Node

SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def create_turns_df(spark, conversations):
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return spark.createDataFrame(Random(0).sample(rows, len(rows)), SCHEMA)


def reference_trie(conversations):
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not children[prefix]
            saved_tokens[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
            )
    parents = {
        prefix: min(ids_by_prefix[prefix[:-1]]) if prefix else None
        for prefix in ids_by_prefix
    }
    return sorted(
        (
            min(ids),
            len(prefix),
            parents[prefix],
            len(ids),
            len(children[prefix]),
            leaf_counts[prefix],
            saved_tokens[prefix],
        )
        for prefix, ids in ids_by_prefix.items()
    )


@given(
    st.lists(st.lists(st.sampled_from([0, 1, 255]), max_size=6).map(bytes), unique=True)
)
def test_radix_tree_is_sorted_and_path_compressed(keys):
    root = Node()
    for key in keys:
        root.insert(key, key)
    nodes = [node for node, _ in root.walk()]
    assert [
        node.key[: node.depth] for node in nodes if node.value is not None
    ] == sorted(keys)
    assert all(
        node.value is not None or len(list(node.children.items())) > 1
        for node in nodes[1:]
    )


def test_radix_node_resizes_through_all_four_capacities():
    root = Node()
    labels = Random(1).sample(range(256), 256)
    for count, label in enumerate(labels, start=1):
        root.insert(bytes([label, 7]), label)
        assert root.children.capacity == min(
            size for size in (4, 16, 48, 256) if size >= count
        )
        assert [child.value for _, child in root.children.items()] == sorted(
            labels[:count]
        )
        assert [n for n in labels if root.children.get(n)] == labels[:count]


@pytest.mark.parametrize("keys_per_tree", [1, 3, 1000])
def test_trie_is_independent_of_partitioning(spark, keys_per_tree):
    rng = Random(keys_per_tree)
    common_turns = [
        ("user", "hola"),
        ("assistant", "hola"),
        ("user", "¿qué?"),
        ("use", "rhola"),
    ]
    conversations = {
        3 * n
        - 50: rng.choices(common_turns, [9, 2, 2, 1], k=rng.randint(0, 5))
        + [("user", f"rare {rng.randrange(400)}") for _ in range(rng.randint(0, 2))]
        for n in range(1500)
    }
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    trie = build_prefix_trie(
        create_turns_df(spark, conversations), ids_df, keys_per_tree=keys_per_tree
    )
    assert values(trie.nodes, *COLUMNS) == reference_trie(conversations)

    nodes = {row["node_id"]: row for row in records(trie.nodes)}
    assert all(
        nodes[row["parent_id"]]["conv_id"] == row["parent_conv_id"]
        for row in nodes.values()
        if row["depth"]
    )
    depths = {
        row["conv_id"]: nodes[row["node_id"]]["depth"] for row in records(trie.ends)
    }
    assert depths == {conv_id: len(turns) for conv_id, turns in conversations.items()}


def test_handles_nulls_duplicate_turns_and_column_collisions(spark):
    long_text = "é" * 300_000
    rows = [
        (1, None, None, None),
        (1, 0, "u", long_text),
        (1, 0, "u", long_text),
        (2, 4, "", ""),
        (2, 9, "u", long_text),
    ]
    rows += [
        (3, 0, "u", "a"),
        (3, 0, "u", "b"),
        (4, 0, "u", "b"),
        (4, 0, "u", "a"),
        (None, 0, "u", "stray"),
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        dict.fromkeys(["key", "step", "depth"], F.lit("x"))
    )
    assert values(build_prefix_trie(turns_df).nodes, *COLUMNS) == [
        (1, 0, None, 4, 2, 2, 600_002),
        (1, 1, 1, 2, 1, 1, 600_000),
        (1, 2, 1, 2, 1, 1, 600_000),
        (1, 3, 1, 1, 0, 1, 0),
        (3, 1, 1, 2, 1, 1, 2),
        (3, 2, 3, 2, 0, 1, 1),
    ]


def test_empty_input_yields_no_nodes_and_empty_conversations_yield_root(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert build_prefix_trie(empty_df).nodes.isEmpty()
    root_only_trie = build_prefix_trie(empty_df, spark.range(5, 8).toDF("conv_id"))
    assert values(root_only_trie.nodes, *COLUMNS) == [(5, 0, None, 3, 0, 1, 0)]


def test_long_conversations_with_custom_token_count(spark):
    shared_prefix = [("user", str(n)) for n in range(5000)]
    turns_df = create_turns_df(
        spark, {1: [*shared_prefix, ("user", "a")], 2: [*shared_prefix, ("user", "b")]}
    )
    nodes_df = build_prefix_trie(turns_df, tokens=F.lit(2)).nodes
    assert values(nodes_df, "depth", "saved_tokens")[:3] == [
        (0, 10_000),
        (1, 10_000),
        (2, 9998),
    ]
    assert nodes_df.count() == 5003


def test_shared_first_turn_does_not_cause_skew(spark, like_a_cluster):
    turns_df = spark.range(8000).selectExpr(
        "id div 2 conv_id", "id % 2 turn", "'u' role", "string(id * (id % 2)) text"
    )
    nodes_df = build_prefix_trie(turns_df).nodes
    assert values(nodes_df.where("depth = 1"), *COLUMNS) == [
        (0, 1, 0, 4000, 4000, 4000, 3999)
    ]
    assert largest_task_share(nodes_df) < 0.3


def test_ids_are_hashed_in_numeric_order_across_id_ranges(spark):
    ids = [-70_000, -1, 2, 10, 65_536, 2**40]
    ids_df = spark.createDataFrame(
        [(b"a", n) for n in [None, *ids[::-1]]] + [(b"b", 7)], "node binary, id long"
    )
    expected = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (",".join(map(str, ids)), "7")
    ]
    assert values(digest_ids(ids_df, "node", "id"), "node", "sha256") == list(
        zip([b"a", b"b"], expected)
    )
