"""Near-duplicate embedding detection using a pivot-permutation index.

A vector's signature is its nearest pivots, ordered by distance, and it is added to the inverted lists of the first
few. Vectors in the same list that share enough pivots form candidate pairs, which are verified by exact cosine
similarity. The lists store only signatures; a full vector is shuffled only to the lists where it has a candidate. See
Amato and Savino, "Approximate Similarity Search in Metric Spaces Using Inverted Files" (2008).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wardline.functions.draws import DEFAULT_SEED, random_bits
from wardline.llm.arrays import Ragged, lengths_to_offsets, ragged_ranges
from wardline.llm.components import to_star_edges, connected_components
from wardline.llm.frames import (
    broadcast_or_salted_join,
    salted_join,
    checkpoint_and_cleanup,
)
from wardline.session import get_shuffle_partitions

# Target and minimum pivot spacing, in multiples of the threshold angle acos(min_cosine). Pivots closer than the target
# split linked vectors across different lists. The minimum applies when the data is too clustered to meet the target.
_PIVOT_SPACING, _LEAST_SPACING = 2.5, 1.25
# Maximum number of pairs a task compares per batch.
_DOT_PRODUCTS_PER_BATCH = 2**21
_MIN_BLOCK_ROWS = 256
# Pivot ids are stored in two bytes.
_MAX_PIVOTS = 2**16
# Candidates may share up to _TRIAL_MARGIN fewer pivots than the worst of _TRIALS simulated links.
_TRIAL_MARGIN, _TRIALS = 2, 2000
# Vectors are added to enough lists that this fraction of simulated links has both endpoints in a common list.
_TARGET_RECALL = 0.995


@dataclass(frozen=True)
class PivotIndex:
    """Index configuration for linking vectors with a cosine similarity of at least ``min_cosine``.

    Each vector is represented by its ``nearest`` pivots and added to ``lists`` inverted lists.

    The index is fitted on a seeded sample of ``pivots_per_root * sqrt(n)`` vectors per embedding dimension, where ``n``
    is the number of distinct vectors of that dimension. The sample is capped at roughly ``max_pivot_values`` values. It
    determines the pivots, the minimum number that linked vectors share, and whether more lists are needed to reach the
    target recall. All vectors are indexed. Lists longer than ``block_rows``, or than half the postings per task, are
    split into blocks. Each pair of blocks (a tile) is a unit of work, so splitting a list loses no links.
    """

    min_cosine: float = 0.93
    nearest: int = 32
    lists: int = 8
    pivots_per_root: int = 4
    max_pivot_values: int = 2**23
    block_rows: int = 8192
    seed: int = DEFAULT_SEED


class _PivotModel(NamedTuple):
    """Mean-centered pivots and candidate generation parameters for one embedding dimension."""

    centre: np.ndarray
    points: np.ndarray
    lists: int
    min_shared: int


def find_similar_vectors(
    vectors: DataFrame, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Cluster near-duplicates and return each row's ``vec_id``, ``n_links`` to other rows, ``component_id`` and ``kept``.

    Rows with the same ``label`` and ``embedding`` dimension are compared in double precision. ``component_id`` is the
    smallest id in the connected component, and that vector is marked as ``kept``. Identical vectors are indexed once,
    and tasks return link counts and star edges instead of all pairs.

    A row has no links if its label is null, or if its vector is null, empty, all zeros or has a null or non-finite
    element. A row with a null id also has no links; it is kept and has no component. Rows with the same id have
    separate link counts but share a component. A very high-dimensional vector is compared with others of the same
    dimension and does not affect the index for other dimensions. Other columns are ignored. Empty input produces an
    empty DataFrame.
    """
    hashed_df = _with_fingerprint(vectors)
    dedup_aggs = (
        F.min("vec_id").alias("node"),
        F.first("label").alias("label"),
        F.first("vector").alias("vector"),
    )
    valid_df = hashed_df.where("identity IS NOT NULL")
    distinct_df = valid_df.groupBy("identity").agg(
        *dedup_aggs, F.count("*").alias("members")
    )
    distinct_df = checkpoint_and_cleanup(
        distinct_df.withColumn("entry", F.monotonically_increasing_id())
    )
    links_df = checkpoint_and_cleanup(_links(distinct_df, index))
    degrees_df = links_df.groupBy("entry").agg(F.sum("partners").alias("partners"))
    counts_df = distinct_df.join(degrees_df, "entry", "left").select(
        "identity", "node", "members", "partners"
    )
    # Give invalid rows a join key derived from their id to avoid null-key skew.
    join_key = F.coalesce(
        "identity", F.xxhash64("vec_id").cast("string").cast("binary")
    ).alias("identity")
    joined_df = checkpoint_and_cleanup(
        salted_join(
            hashed_df.select("vec_id", join_key),
            counts_df,
            "identity",
            "vec_id",
            "left",
            distinct_df,
        )
    )
    components_df = connected_components(
        links_df.select("node", "root").union(joined_df.select("vec_id", "node"))
    )
    return joined_df.join(
        components_df.withColumnRenamed("node", "vec_id"), "vec_id", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(members - 1, 0) + coalesce(partners, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "component IS NULL AS kept",
    )


def estimate_link_recall(
    vectors: DataFrame,
    results: DataFrame,
    index: PivotIndex = PivotIndex(),
    every: int = 100,
) -> float:
    """Estimate the link recall of ``results`` from ``find_similar_vectors``, using ids divisible by ``every`` as queries.

    Ground truth comes from a blockwise brute-force comparison of the queries against all vectors. Returns 1.0 if there
    are no true links.
    """
    valid_df = (
        _with_fingerprint(vectors)
        .where("identity IS NOT NULL")
        .withColumn("length", F.size("vector"))
    )
    is_query = F.col("vec_id") % every == 0
    num_queries, num_rows = valid_df.agg(F.count_if(is_query), F.count("*")).first()

    def group_by_block_pair(
        df: DataFrame, block_col: str, size: int, other_block_col: str, other_size: int
    ) -> GroupedData:
        bucketed_df = df.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), F.lit(size // index.block_rows + 1))
        )
        replicated_df = bucketed_df.withColumn(
            other_block_col,
            F.expr(f"explode(sequence(0L, {other_size // index.block_rows}))"),
        )
        return replicated_df.groupBy("label", "length", "query_block", "row_block")

    def count_links(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        if not query_block.num_rows or not row_block.num_rows:
            return pa.table({"links": [0]})
        left = _normalize_rows(_to_matrix(query_block["vector"]))
        right = _normalize_rows(_to_matrix(row_block["vector"]))
        batches = _batch_slices(len(left), len(right))
        return pa.table(
            {
                "links": [
                    (left[batch] @ right.T >= index.min_cosine).sum()
                    for batch in batches
                ]
            }
        )

    query_blocks = group_by_block_pair(
        checkpoint_and_cleanup(valid_df.where(is_query)),
        "query_block",
        num_queries,
        "row_block",
        num_rows,
    )
    tiles = query_blocks.cogroup(
        group_by_block_pair(valid_df, "row_block", num_rows, "query_block", num_queries)
    )
    link_counts_df = tiles.applyInArrow(count_links, "links long")
    # Exclude each query's self-match.
    num_true_links = (link_counts_df.agg(F.sum("links")).first()[0] or 0) - num_queries
    return (
        results.where(is_query).agg(F.sum("n_links")).first()[0] / num_true_links
        if num_true_links
        else 1.0
    )


def _with_fingerprint(vectors: DataFrame) -> DataFrame:
    """Add ``identity``, a 128-bit hash of the label and vector, or null for rows that cannot be linked."""
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    is_valid = f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    hash_hex = " || ".join(
        f"lpad(hex(xxhash64({salt}, label, vector)), 16, '0')" for salt in (1, 2)
    )
    df = vectors.selectExpr("bigint(vec_id) AS vec_id", "label", "embedding AS vector")
    return df.withColumn("identity", F.expr(f"if({is_valid}, unhex({hash_hex}), NULL)"))


def _links(distinct_df: DataFrame, index: PivotIndex) -> DataFrame:
    """Return one row per tile and linked ``entry``, with its neighbor count (``partners``) and ``root`` in that tile."""
    num_vectors = distinct_df.count()
    models = _fit_pivots(distinct_df, num_vectors, index)
    num_lists = max((model.lists for model in models.values()), default=index.lists)
    postings_per_task = (
        num_vectors * num_lists // get_shuffle_partitions(distinct_df.sparkSession)
    )
    block_rows = min(max(postings_per_task // 2, _MIN_BLOCK_ROWS), index.block_rows)
    broadcast_pivots = distinct_df.sparkSession.sparkContext.broadcast(
        {dim: model[:2] for dim, model in models.items()}
    )
    min_shared_by_dim = {dim: model.min_shared for dim, model in models.items()}

    @F.arrow_udf("array<short>")
    def compute_signatures(vectors: pa.Array) -> pa.Array:
        # Vectors whose dimension is missing from the sample fall back to a single shared list.
        signatures = np.full((len(vectors), index.nearest), -1)
        signatures[:, 0] = 0
        for positions, unit_vectors in _group_by_dimension(vectors):
            if unit_vectors.shape[1] in broadcast_pivots.value:
                centroid, pivots = broadcast_pivots.value[unit_vectors.shape[1]]
                pivot_ids = _find_nearest_neighbors(
                    unit_vectors - centroid, pivots, index.nearest
                )
                signatures[positions, : pivot_ids.shape[1]] = pivot_ids
        return Ragged(
            signatures[signatures >= 0].astype(np.int16),
            lengths_to_offsets((signatures >= 0).sum(axis=1)),
        ).to_lists()

    def iter_candidates(
        key: tuple[pa.Scalar, ...], tile: pa.Table
    ) -> Iterator[tuple[np.ndarray, ...]]:
        _, dim, pivot, low, high = (field.as_py() for field in key)
        return _iter_candidate_pairs(
            tile, pivot, low, high, min_shared_by_dim.get(dim, 1), num_lists
        )

    def filter_candidates(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        has_candidate = np.zeros(tile.num_rows, bool)
        for left_idx, right_idx, _ in iter_candidates(key, tile):
            has_candidate[left_idx] = has_candidate[right_idx] = True
        return tile.select(["entry", "pivot", "pivots"]).filter(has_candidate)

    def verify_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        return _verify_candidates(tile, iter_candidates(key, tile), index.min_cosine)

    vectors_df = distinct_df.selectExpr(
        "entry",
        "node",
        "members AS copies",
        "label",
        "size(vector) AS length",
        "vector",
    )
    signatures_df = checkpoint_and_cleanup(
        vectors_df.select(
            "entry", "label", "length", compute_signatures("vector").alias("pivots")
        )
    )
    postings_df = signatures_df.withColumn(
        "pivot", F.explode(F.slice("pivots", 1, num_lists))
    )
    candidates_df = _group_into_tiles(postings_df, block_rows).applyInArrow(
        filter_candidates, "entry long, pivot short, pivots array<short>"
    )
    tiles = _group_into_tiles(
        checkpoint_and_cleanup(candidates_df.distinct()).join(vectors_df, "entry"),
        block_rows,
    )
    return tiles.applyInArrow(
        verify_tile, "entry long, partners long, node long, root long"
    )


def _fit_pivots(
    distinct_df: DataFrame, num_vectors: int, index: PivotIndex
) -> dict[int, _PivotModel]:
    """Fit a pivot model per dimension, limiting each to a share of ``max_pivot_values`` proportional to its row count."""
    pivot_budget = (
        f"floor({index.max_pivot_values} * (count / {max(num_vectors, 1)}) / length)"
    )
    sample_size = F.expr(
        f"least(ceil({index.pivots_per_root} * sqrt(count)), {pivot_budget}, {_MAX_PIVOTS}) AS size"
    )
    dims_df = (
        distinct_df.groupBy(F.size("vector").alias("length"))
        .count()
        .select("*", sample_size)
        .where("size > 0")
    )
    # Safe to broadcast: each remaining dimension has budget for a pivot, so they sum to at most ``max_pivot_values``.
    joined_df = distinct_df.withColumn("length", F.size("vector")).join(
        F.broadcast(dims_df), "length"
    )
    randomized_df = joined_df.withColumn(
        "draw", F.pmod(random_bits("identity", index.seed, "pivot"), "count")
    )
    sample = (
        randomized_df.where("draw < size")
        .orderBy("draw", "identity")
        .select("vector")
        .toArrow()
    )
    return {
        vectors.shape[1]: _fit_pivots_for_dimension(vectors, index)
        for _, vectors in _group_by_dimension(sample["vector"].combine_chunks())
    }


def _fit_pivots_for_dimension(sample: np.ndarray, index: PivotIndex) -> _PivotModel:
    """Select pivots from the sample and tune candidate generation on simulated links.

    A link is simulated by rotating a sampled vector by the threshold angle, in a direction in which the data varies.
    """
    raw_pivots = _select_distant_vectors(sample, index)
    rng = np.random.default_rng(index.seed)
    # Without centering, vectors with a common direction would all map to the same few pivots.
    centroid = raw_pivots.mean(axis=0)
    pivots = (raw_pivots - centroid) / np.maximum(
        np.linalg.norm(raw_pivots - centroid, axis=1, keepdims=True), 1e-9
    )
    sources, targets = sample[rng.integers(len(sample), size=(2, _TRIALS))]
    tangents = targets - centroid
    tangents -= (tangents * sources).sum(axis=1, keepdims=True) * sources
    tangents /= np.maximum(np.linalg.norm(tangents, axis=1, keepdims=True), 1e-9)
    rotated = index.min_cosine * sources + math.sqrt(1 - index.min_cosine**2) * tangents
    signatures = [
        _find_nearest_neighbors(vectors - centroid, pivots, index.nearest)
        for vectors in (sources, rotated)
    ]
    is_shared = signatures[0][:, :, None] == signatures[1][:, None, :]

    def estimate_recall(k: int) -> float:
        # Skip the nearest pivot: a sampled vector is usually a pivot itself, while other vectors have none that close.
        return is_shared[:, min(1, len(pivots) - 1) : k, :k].any(axis=(1, 2)).mean()

    num_lists = next(
        (
            k
            for k in range(index.lists, index.nearest)
            if estimate_recall(k) >= _TARGET_RECALL
        ),
        index.nearest,
    )
    return _PivotModel(
        centroid,
        pivots,
        num_lists,
        max(int(is_shared.sum(axis=(1, 2)).min()) - _TRIAL_MARGIN, 1),
    )


def _group_into_tiles(postings_df: DataFrame, block_rows: int) -> GroupedData:
    """Replicate each posting once per block of its list, then group by list and block pair (``low``, ``high``)."""
    keyed_df = postings_df.withColumn("list", F.xxhash64("label", "length", "pivot"))
    list_sizes_df = keyed_df.groupBy("list").agg(F.count("*").alias("members"))
    oversized_df = checkpoint_and_cleanup(
        list_sizes_df.where(F.col("members") > block_rows)
    )
    return (
        broadcast_or_salted_join(keyed_df, oversized_df, "list", "entry", "left")
        .withColumn("blocks", F.expr(f"ceil(coalesce(members, 1) / {block_rows})"))
        .withColumn("block", F.expr("pmod(xxhash64(entry), blocks)"))
        .withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
        .selectExpr(
            *postings_df.columns,
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        )
        .groupBy("label", "length", "pivot", "low", "high")
    )


def _iter_candidate_pairs(
    tile: pa.Table, pivot: int, low: int, high: int, min_shared: int, num_lists: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (low block row indices, high block row indices, candidate pair mask).

    Shared pivots are counted using an inverted index of the high block. To avoid duplicates, a pair that appears in
    several lists is a candidate only in the list with the lowest pivot id.
    """
    block_ids = tile["block"].to_numpy()
    pivots = _to_matrix(tile["pivots"])
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)
    width = pivots.shape[1]
    order = np.argsort(pivots[right], axis=None)
    right_pivots, (right_rows, right_ranks) = pivots[right].ravel()[order], np.divmod(
        order, width
    )
    for batch in _batch_slices(len(left), len(right_pivots)):
        left_pivots = pivots[left[batch]].ravel()
        shape = (len(left[batch]), len(right))
        start = np.searchsorted(right_pivots, left_pivots)
        matches = ragged_ranges(
            start, np.searchsorted(right_pivots, left_pivots, "right") - start
        )
        (left_rows, left_ranks), match_idx = (
            np.divmod(matches.owners, width),
            matches.values,
        )
        pair_idx = left_rows * len(right) + right_rows[match_idx]
        shared_counts = np.bincount(pair_idx, minlength=math.prod(shape))
        shared_counts[
            pair_idx[
                (left_ranks < num_lists)
                & (right_ranks[match_idx] < num_lists)
                & (right_pivots[match_idx] < pivot)
            ]
        ] = 0
        is_candidate = shared_counts.reshape(shape) >= min_shared
        if low == high:
            is_candidate = np.triu(is_candidate, batch.start + 1)
        left_mask = is_candidate.any(axis=1)
        right_mask = is_candidate.any(axis=0)
        yield left[batch][left_mask], right[right_mask], is_candidate[left_mask][
            :, right_mask
        ]


def _verify_candidates(
    tile: pa.Table, candidates: Iterator[tuple[np.ndarray, ...]], min_cosine: float
) -> pa.Table:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    unit_vectors = _normalize_rows(_to_matrix(tile["vector"]))
    degrees = np.zeros(tile.num_rows, np.int64)
    star_edges = [np.zeros((2, 0), np.int64)]
    for left_idx, right_idx, is_candidate in candidates:
        is_linked = is_candidate & (
            unit_vectors[left_idx] @ unit_vectors[right_idx].T >= min_cosine
        )
        degrees[left_idx] += is_linked @ copies[right_idx]
        degrees[right_idx] += copies[left_idx] @ is_linked
        link_rows, link_cols = np.nonzero(is_linked)
        star_edges.append(to_star_edges(left_idx[link_rows], right_idx[link_cols]))
    node_idx, root_idx = to_star_edges(*np.hstack(star_edges))
    roots = nodes.copy()
    roots[node_idx] = nodes[root_idx]
    columns = {
        "entry": tile["entry"],
        "partners": degrees,
        "node": nodes,
        "root": roots,
    }
    return pa.table(columns).filter(degrees > 0)


def _to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    return (
        list_column.combine_chunks().flatten().to_numpy().reshape(len(list_column), -1)
    )


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row positions and a matrix of L2-normalized vectors for each distinct dimension."""
    dims = vectors.value_lengths().to_numpy()
    for dim in np.unique(dims):
        positions = np.flatnonzero(dims == dim)
        yield positions, _normalize_rows(
            vectors.take(positions).flatten().to_numpy().reshape(-1, dim)
        )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring extreme values.
    matrix_f64 = matrix.astype(np.float64)
    scaled = np.ldexp(
        matrix_f64, -np.frexp(np.abs(matrix_f64).max(axis=1, keepdims=True))[1]
    )
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _select_distant_vectors(sample: np.ndarray, index: PivotIndex) -> np.ndarray:
    """Select the sampled vectors that are well separated from all earlier ones.

    If too few qualify, exclude near-duplicates and select the most distant half of the rest.
    """
    points = sample.astype(np.float32)
    max_cosines = []
    for batch in _batch_slices(len(points), len(points)):
        max_cosines.append(
            np.tril(points[batch] @ points[: batch.stop].T + 1, batch.start - 1).max(
                axis=1
            )
            - 1
        )
    cosines = np.concatenate(max_cosines)
    angle = math.acos(index.min_cosine)
    target_cosine, cosine_limit = (
        math.cos(min(spacing * angle, math.pi))
        for spacing in (_PIVOT_SPACING, _LEAST_SPACING)
    )
    return points[
        cosines <= max(target_cosine, np.median(cosines[cosines <= cosine_limit]))
    ]


def _find_nearest_neighbors(
    queries: np.ndarray, points: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` nearest points for each query vector, nearest first."""
    k, neighbors = min(k, len(points)), []
    for batch in _batch_slices(len(queries), len(points)):
        distances = -queries[batch].astype(np.float32) @ points.T
        top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
        neighbors.append(
            np.take_along_axis(
                top_k,
                np.take_along_axis(distances, top_k, axis=1).argsort(axis=1),
                axis=1,
            )
        )
    return np.vstack(neighbors)


def _batch_slices(num_rows: int, num_cols: int) -> list[slice]:
    batch_size = max(_DOT_PRODUCTS_PER_BATCH // max(num_cols, 1), 1)
    return [
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    ]
