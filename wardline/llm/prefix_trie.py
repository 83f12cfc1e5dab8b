"""Prefix trie of conversation turns, so that shared prefixes are stored or computed only once.

Each turn has a 128-bit id, and a conversation's key is the concatenation of its turn ids in big-endian bytes, so every
subtree is a contiguous range of the sorted keys. The keys are range-partitioned into equal-sized slices regardless of
shared prefixes, and each slice is built into an adaptive radix tree. Only the nodes on a slice's two boundaries need
to be merged across slices.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.llm.frames import checkpoint_and_cleanup
from wardline.llm.radix_tree import Node
from wardline.operators.ordering import number_rows
from wardline.session import get_shuffle_partitions

ID_BYTES = 16
# Maximum number of distinct conversations per radix tree.
KEYS_PER_TREE = 20_000

_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PART_TYPES = {
    "slice": "long",
    "node_id": "binary",
    "parent_id": "binary",
    "depth": "long",
    "conv_id": "long",
    "parent_conv_id": "long",
    **dict.fromkeys(_COUNT_COLUMNS, "long"),
    "on_edge": "boolean",
}
_ARROW_TYPES = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
_NODES_PER_BATCH = 10_000
# Slices are hash-partitioned across tasks, so each task needs several to balance the load.
_SLICES_PER_TASK = 4


class PrefixTrie(NamedTuple):
    """A trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to its terminal ``node_id``."""

    nodes: DataFrame
    ends: DataFrame


@dataclass(slots=True)
class _SubtreeStats:
    """Aggregates over a radix node's subtree. ``first`` and ``last`` are key indices within the slice."""

    first: int
    last: int
    conv_id: int
    n_convs: int
    n_leaves: int = 0
    # The number of nearest turn-aligned descendants, and the tokens saved in their subtrees.
    n_children: int = 0
    saved_tokens: int = 0


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    tokens: Column | None = None,
    keys_per_tree: int = KEYS_PER_TREE,
) -> PrefixTrie:
    """Build the trie of the conversations in ``turns``, which has ``conv_id``, ``turn``, ``role`` and ``text``.

    Each distinct prefix of turns is a node, with the root at depth 0. A node's members are the conversations with that
    prefix. A node has ``node_id``, ``parent_id``, ``depth``, its minimum member ``conv_id``, the parent's minimum as
    ``parent_conv_id``, ``n_convs`` and ``n_children``. Over its subtree, ``n_leaves`` counts the leaf nodes, and
    ``saved_tokens`` sums the tokens of each node's last turn for every member but one. ``tokens`` computes a turn's
    token count from its role and text, and defaults to the text's UTF-8 byte length. ``conv_ids`` may include
    conversations without turns.

    A null role or text is treated as empty. Null turn numbers sort first, ties are broken by turn id, and a duplicate
    row counts as an additional turn. Rows with a null ``conv_id`` are dropped. Texts of any length are hashed in full
    and never shuffled; a conversation is a single value of 24 bytes per turn. Other columns are ignored. If there are
    no conversations, the trie has no nodes, not even a root.
    """
    keys = checkpoint_and_cleanup(
        _build_conversation_keys(
            turns, conv_ids, F.octet_length("text") if tokens is None else tokens
        )
    )
    distinct_keys = keys.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.min("tokens").alias("tokens"),
    )
    schema = ", ".join(f"{name} {data_type}" for name, data_type in _PART_TYPES.items())
    partial_nodes = checkpoint_and_cleanup(
        _range_partition_keys(distinct_keys, keys_per_tree)
        .groupBy("slice")
        .applyInArrow(_build_partial_nodes, schema)
    )
    return PrefixTrie(
        _merge_partial_nodes(partial_nodes),
        keys.select("conv_id", _hash_id(F.col("key")).alias("node_id")),
    )


def _hash_id(content: Column) -> Column:
    return F.unhex(F.substring(F.sha2(content, 256), 1, 2 * ID_BYTES))


def _build_conversation_keys(
    turns: DataFrame, conv_ids: DataFrame | None, tokens: Column
) -> DataFrame:
    """Return each conversation's ``key`` and its per-turn token counts as ``tokens``."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turn_id = _hash_id(F.concat_ws(":", F.length(role), role, text)).alias("id")
    step = F.struct(
        "turn", turn_id, F.coalesce(tokens.cast("long"), F.lit(0)).alias("tokens")
    )
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    steps = turns.select(conv_id, step.alias("step"))
    if conv_ids is not None:
        steps = steps.unionByName(conv_ids.select(conv_id), allowMissingColumns=True)
    sorted_steps = F.sort_array(F.collect_list("step")).alias("steps")
    return (
        steps.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(sorted_steps)
        .selectExpr(
            "conv_id",
            "unhex(array_join(transform(steps.id, id -> hex(id)), '')) AS key",
            "steps.tokens",
        )
    )


def _range_partition_keys(distinct_keys: DataFrame, keys_per_tree: int) -> DataFrame:
    """Split the sorted keys into slices. Each also gets the preceding key, flagged ``lent``, to avoid double counting."""
    num_partitions = get_shuffle_partitions(distinct_keys.sparkSession)
    ranked, num_keys = number_rows(distinct_keys, ["key"], "rank", after=-1)
    slice_size = min(keys_per_tree, num_keys // (_SLICES_PER_TASK * num_partitions) + 1)
    slice_ids = F.expr(
        f"explode(sequence(rank div {slice_size}, least(rank + 1, {num_keys - 1}) div {slice_size}))"
    )
    sliced_keys = ranked.withColumn("slice", slice_ids).withColumn(
        "lent", F.expr(f"slice != rank div {slice_size}")
    )
    return sliced_keys.repartition(num_partitions, "slice")


def _build_partial_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = sorted(
        (row for batch in batches for row in batch.to_pylist()), key=itemgetter("rank")
    )
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in _PART_TYPES.items()}
    )
    partial_nodes = _iter_aligned_nodes(keys)
    while batch_rows := list(islice(partial_nodes, _NODES_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows)), schema=schema)


def _iter_aligned_nodes(keys: list[dict[str, Any]]) -> Iterator[tuple]:
    """Yield a row for each turn boundary in a slice's radix tree.

    The overlap key from the previous slice (``lent``) is inserted as a single conversation, and its own contribution
    is then subtracted. This makes a node's partial counts additive across slices.
    """
    root = Node()
    for index, row in enumerate(keys):
        root.insert(row["key"], index)
    tree = root.walk()
    has_overlap = keys[0]["lent"]
    slice_id = keys[0]["slice"]
    # Per radix node, the state of the last turn-aligned node on its path: the running hash and, if final, the conv_id.
    path_states = []
    for (node, parent_index), stats in zip(tree, _compute_subtree_stats(tree, keys)):
        prefix_hash, parent_conv_id = (
            path_states[parent_index] if parent_index >= 0 else (hashlib.sha256(), None)
        )
        prefix_hash = prefix_hash.copy()
        tokens = keys[stats.first]["tokens"]
        depths = _aligned_depths(tree, node, parent_index)
        overlap_count = int(has_overlap and stats.first == 0)
        on_boundary = bool(overlap_count) or stats.last == len(keys) - 1
        saved_tokens = stats.saved_tokens + _count_saved_tokens(depths, stats, tokens)
        for depth in depths:
            parent_id = prefix_hash.digest()[:ID_BYTES] if depth else None
            prefix_hash.update(
                node.key[max(depth - 1, 0) * ID_BYTES : depth * ID_BYTES]
            )
            n_children = (stats.n_children if depth == depths[-1] else 1) - (
                overlap_count if depth < len(tokens) else 0
            )
            if stats.n_convs > overlap_count:
                id_fields = (
                    slice_id,
                    prefix_hash.digest()[:ID_BYTES],
                    parent_id,
                    depth,
                    stats.conv_id,
                    parent_conv_id,
                )
                yield *id_fields, stats.n_convs - overlap_count, n_children, stats.n_leaves - overlap_count, saved_tokens, on_boundary
            saved_tokens -= _count_saved_tokens(range(depth, depth + 1), stats, tokens)
            parent_conv_id = None if on_boundary else stats.conv_id
        path_states.append((prefix_hash, parent_conv_id))


def _compute_subtree_stats(
    tree: list[tuple[Node, int]], keys: list[dict[str, Any]]
) -> list[_SubtreeStats]:
    subtree_stats = []
    for node, _ in tree:
        if node.value is None:
            subtree_stats.append(_SubtreeStats(len(keys), -1, 2**63, 0))
        else:
            row = keys[node.value]
            subtree_stats.append(
                _SubtreeStats(
                    node.value,
                    node.value,
                    row["conv_id"],
                    1 if row["lent"] else row["n_convs"],
                )
            )
    for (node, parent_index), stats in zip(reversed(tree), reversed(subtree_stats)):
        stats.n_leaves = max(stats.n_leaves, 1)
        if parent_index >= 0:
            parent_stats = subtree_stats[parent_index]
            depths = _aligned_depths(tree, node, parent_index)
            parent_stats.first, parent_stats.last = min(
                parent_stats.first, stats.first
            ), max(parent_stats.last, stats.last)
            parent_stats.conv_id = min(parent_stats.conv_id, stats.conv_id)
            parent_stats.n_convs += stats.n_convs
            parent_stats.n_leaves += stats.n_leaves
            parent_stats.n_children += 1 if depths else stats.n_children
            parent_stats.saved_tokens += stats.saved_tokens + _count_saved_tokens(
                depths, stats, keys[stats.first]["tokens"]
            )
    return subtree_stats


def _aligned_depths(
    tree: list[tuple[Node, int]], node: Node, parent_index: int
) -> range:
    """Return the turn depths that end on a node's compressed path. May be empty for a branch inside a turn id."""
    return range(
        tree[parent_index][0].depth // ID_BYTES + 1 if parent_index >= 0 else 0,
        node.depth // ID_BYTES + 1,
    )


def _count_saved_tokens(depths: range, stats: _SubtreeStats, tokens: list[int]) -> int:
    return (stats.n_convs - 1) * sum(tokens[max(depths.start - 1, 0) : depths.stop - 1])


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Aggregate the partial nodes on slice boundaries and propagate their minimum ``conv_id`` to their children."""
    boundary_nodes = partial_nodes.where("on_edge")
    min_exprs = (F.min(name).alias(name) for name in ("slice", "conv_id"))
    sum_exprs = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    merged_nodes = boundary_nodes.groupBy("node_id", "parent_id", "depth").agg(
        *min_exprs, *sum_exprs
    )
    # Replicate parents per slice to avoid join skew on the children of the root or of a common first turn.
    parents = boundary_nodes.select("slice", "node_id").join(
        merged_nodes.select("node_id", "conv_id"), "node_id"
    )
    parents = parents.selectExpr(
        "slice", "node_id AS parent_id", "conv_id AS parent_conv_id"
    )
    interior_nodes = partial_nodes.where("NOT on_edge")
    unresolved_nodes = (
        interior_nodes.where("parent_conv_id IS NULL")
        .select(*merged_nodes.columns)
        .union(merged_nodes)
    )
    resolved_nodes = unresolved_nodes.join(parents, ["slice", "parent_id"], "left")
    columns = partial_nodes.drop("slice", "on_edge").columns
    return (
        interior_nodes.where("parent_conv_id IS NOT NULL")
        .select(*columns)
        .union(resolved_nodes.select(*columns))
    )
