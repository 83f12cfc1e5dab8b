"""Exact Jaccard similarity search, in bounded-size tiles, among sets that share a bucket but not yet a component.

Each candidate group (``crowd``) is split into blocks. A task compares one pair of blocks (a tile) at a time and returns
star edges. A set is therefore shuffled once per block it is compared with, and set pairs are never materialized as rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.arrays import Ragged, lengths_to_offsets, run_start_mask
from wardline.llm.components import to_star_edges
from wardline.llm.frames import broadcast_or_salted_join, checkpoint_and_cleanup
from wardline.llm.picking import split_by_ids
from wardline.llm.postings import find_shared_keys

# Approximate maximum number of sets and of shingles per block.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 2**20

# Shingles in more than _RARE_UP_TO sets of a tile are counted by matrix multiplication, _COLUMNS_AT_ONCE at a time.
_RARE_UP_TO, _COLUMNS_AT_ONCE = 16, 2048


def find_edges_in_candidate_groups(
    members: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return edges that connect every pair of components with similar sets in the same candidate group.

    ``members`` must be checkpointed and have ``crowd``, ``node``, ``component`` and the ``size`` of the node's set.
    """
    groups = _count_blocks_per_group(members)
    if not (large_groups := groups.where("outer_blocks > 1")).isEmpty():
        members = _prune_dissimilar_members(
            members,
            checkpoint_and_cleanup(large_groups.select("crowd")),
            sets,
            min_percent,
        )
        groups = _count_blocks_per_group(members)
    # The blocks of a group's largest component are numbered last and need not be compared with each other.
    in_largest_component = "component = largest"
    block_index_sql = "pmod(xxhash64(node), {}_blocks)".format
    block_assignments = broadcast_or_salted_join(
        members, groups, "crowd", "node"
    ).selectExpr(
        "crowd",
        "node",
        "component",
        f"if({in_largest_component}, outer_blocks + {block_index_sql('inner')}, {block_index_sql('outer')}) AS block",
        f"outer_blocks + if({in_largest_component}, 0, inner_blocks) AS partners",
    )
    assigned_sets = sets.join(block_assignments.hint("merge"), "node")
    # A tile compares all of its sets, so a block does not need to be paired with itself.
    replicated_sets = assigned_sets.withColumn(
        "other", F.expr("explode(array_remove(sequence(0, partners - 1), block))")
    ).selectExpr(
        "crowd",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "component",
        "shingles",
    )
    return replicated_sets.groupBy("crowd", "low", "high").applyInArrow(
        lambda tile: _links(tile, min_percent), "a long, b long"
    )


def _count_blocks_per_group(members: DataFrame) -> DataFrame:
    """For each multi-component group, return its ``largest`` component and the block counts for it and for the rest."""
    fractional_blocks = F.sum(
        F.greatest(F.col("size") / BLOCK_SHINGLES, F.lit(1 / BLOCK_SETS))
    ).alias("filled")
    component_sizes = members.groupBy("crowd", "component").agg(
        fractional_blocks, F.count("*").alias("members")
    )
    groups = component_sizes.groupBy("crowd").agg(
        F.max_by("component", "filled").alias("largest"),
        F.ceil(F.max("filled")).alias("inner_blocks"),
        F.ceil(F.sum("filled") - F.max("filled")).alias("outer_blocks"),
        F.sum("members").alias("members"),
    )
    return checkpoint_and_cleanup(groups.where("outer_blocks > 0"))


def _prune_dissimilar_members(
    members: DataFrame, large_groups: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Drop members of ``large_groups`` that provably match no other member, such as texts that only share a template.

    Uses an upper bound on Jaccard similarity: a set's intersection with another is limited to its shingles that occur
    in any other set, and their union also includes the shingles unique to the other set.
    """
    large_group_members, other_members = split_by_ids(members, large_groups)
    member_sets = split_by_ids(
        sets, checkpoint_and_cleanup(large_group_members.select("node").distinct())
    ).listed
    # A duplicate id has several sets under the same node, so give each set its own id.
    sets_with_id = checkpoint_and_cleanup(
        member_sets.withColumn("number", F.monotonically_increasing_id())
    )
    shared_keys = find_shared_keys(
        sets_with_id.selectExpr("number AS node", "number AS owner", "shingles AS keys")
    )
    shared_counts = shared_keys.groupBy(F.col("node").alias("number")).agg(
        F.sum(F.size("keys")).alias("shared")
    )
    shingle_counts = sets_with_id.selectExpr(
        "node", "number", "size(shingles) AS n_shingles"
    ).join(shared_counts, "number", "left")
    overlap_stats = shingle_counts.fillna({"shared": 0}).selectExpr(
        "node", "shared", "n_shingles - shared AS own"
    )
    member_stats = checkpoint_and_cleanup(
        large_group_members.join(overlap_stats, "node")
    )
    group_stats = checkpoint_and_cleanup(
        member_stats.groupBy("crowd").agg(
            F.min("own").alias("least_own"), F.count("*").alias("members")
        )
    )
    can_meet_threshold = f"100 * shared >= {min_percent} * (shared + own + least_own)"
    candidates = (
        broadcast_or_salted_join(member_stats, group_stats, "crowd", "node")
        .where(can_meet_threshold)
        .select(*members.columns)
        .distinct()
    )
    return checkpoint_and_cleanup(candidates.unionByName(other_members))


def _links(tile: pa.Table, min_percent: int) -> pa.Table:
    shingles = tile["shingles"].combine_chunks()
    components = tile["component"].to_numpy()
    sets = Ragged(
        shingles.flatten().to_numpy(), lengths_to_offsets(shingles.value_lengths())
    )
    is_similar = (100 + min_percent) * _pairwise_intersection_sizes(
        sets
    ) >= min_percent * np.add.outer(sets.lengths, sets.lengths)
    left, right = np.nonzero(is_similar & np.not_equal.outer(components, components))
    return pa.table(
        list(to_star_edges(components[left], components[right])), names=["a", "b"]
    )


def _pairwise_intersection_sizes(sets: Ragged) -> np.ndarray:
    """Return a matrix whose entries above the diagonal count the shingles shared by each pair of sets."""
    order = np.argsort(sets.values, kind="stable")
    num_sets = len(sets.lengths)
    shingle_ids = np.cumsum(run_start_mask(sets.values[order])) - 1
    set_indices = sets.owners[order]
    frequency = np.bincount(shingle_ids)[shingle_ids]
    intersection_sizes = np.zeros((num_sets, num_sets), np.int64)

    # A shingle's postings are contiguous after sorting, so those of a rare shingle are only a few positions apart.
    left_positions = np.flatnonzero(frequency <= _RARE_UP_TO)
    offset = 0
    while left_positions.size:
        offset += 1
        left_positions = left_positions[left_positions + offset < len(shingle_ids)]
        left_positions = left_positions[
            shingle_ids[left_positions + offset] == shingle_ids[left_positions]
        ]
        np.add.at(
            intersection_sizes.ravel(),
            set_indices[left_positions] * num_sets
            + set_indices[left_positions + offset],
            1,
        )

    rows = set_indices[frequency > _RARE_UP_TO]
    columns = np.cumsum(run_start_mask(shingle_ids[frequency > _RARE_UP_TO])) - 1
    for chunk in np.split(
        np.arange(len(rows)),
        np.flatnonzero(run_start_mask(columns // _COLUMNS_AT_ONCE)),
    )[1:]:
        incidence_matrix = np.zeros(
            (num_sets, columns[chunk[-1]] % _COLUMNS_AT_ONCE + 1), np.float32
        )
        incidence_matrix[rows[chunk], columns[chunk] % _COLUMNS_AT_ONCE] = 1
        intersection_sizes += (incidence_matrix @ incidence_matrix.T).astype(np.int64)
    return intersection_sizes
