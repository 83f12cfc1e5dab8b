"""Cluster similar shingle sets using MinHash buckets, without enumerating all pairs in a bucket."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.components import connected_components
from wardline.llm.frames import salted_join, checkpoint_and_cleanup
from wardline.llm.set_tiles import find_edges_in_candidate_groups

_CANDIDATE_GROUP_BITS = 8


def group_similar_sets(
    sketches: DataFrame,
    load_sets: Callable[[DataFrame], DataFrame],
    min_percent: int,
    twins_below: int | None = None,
) -> DataFrame:
    """Return the ``connected_components`` of sets with a Jaccard similarity of at least ``min_percent``.

    ``sketches`` must be checkpointed and contain ``node`` and the MinHash sketch of its set. ``load_sets`` returns
    the full ``shingles`` for checkpointed ``node`` ids, and is only called for nodes that have a candidate match.

    Identical sets are linked by digest and deduplicated to one representative. Each bucket member is compared with
    the bucket's smallest node (the hub), so n members need n - 1 comparisons. Members left in different components
    may still be similar to each other, so they go through an exact tiled search that returns star edges.

    If ``twins_below`` is set, node ids must be non-negative, and nodes below it are also clustered separately under
    the mirrored ids ``~node``. Any bucket containing such nodes has one as its hub, so both clusterings reuse the
    same comparisons.
    """
    sketches = sketches.where("n_shingles > 0 AND node IS NOT NULL")
    duplicate_edges = checkpoint_and_cleanup(
        _build_star_edges(sketches.select("node", F.col("digest").alias("bucket")))
    )
    unique_sketches = sketches.groupBy("digest").agg(
        F.min("node").alias("node"), F.first("buckets").alias("buckets")
    )
    stars = checkpoint_and_cleanup(
        _build_star_edges(
            unique_sketches.select("node", F.explode("buckets").alias("bucket"))
        ).distinct()
    )
    sets = checkpoint_and_cleanup(
        load_sets(
            checkpoint_and_cleanup(
                stars.select(F.explode(F.array("hub", "node")).alias("node")).distinct()
            )
        )
    )
    components = connected_components(
        _with_mirrored_edges(_confirmed(stars, sets, min_percent), twins_below)
    )

    spokes = _find_unmerged_stars(_with_mirrored_edges(stars, twins_below), components)
    if twins_below:
        spokes = spokes.selectExpr(
            f"hub % {twins_below} AS hub", "greatest(node, ~node) AS node", "component"
        )
    # Hubs with nearby ids share a candidate group, as they are often hubs of the same sets in different bands.
    candidates = spokes.select(
        F.shiftright("hub", _CANDIDATE_GROUP_BITS).alias("crowd"), "node", "component"
    ).distinct()
    set_sizes = sets.groupBy("node").agg(F.sum(F.size("shingles")).alias("size"))
    # Running the search and graph contraction in one task would need a second Python worker per core,
    # which Spark would keep alive.
    missed_edges = checkpoint_and_cleanup(
        find_edges_in_candidate_groups(
            checkpoint_and_cleanup(candidates.join(set_sizes, "node")),
            sets,
            min_percent,
        )
    )
    return connected_components(
        components.union(_with_mirrored_edges(duplicate_edges, twins_below)).union(
            missed_edges
        )
    )


def _with_mirrored_edges(edges: DataFrame, twins_below: int | None) -> DataFrame:
    """Add a mirrored edge ``(~hub, ~node)`` for each edge with both endpoints below ``twins_below``."""
    if not twins_below:
        return edges
    edge_and_mirror = "array(struct(hub, node), struct(~hub AS hub, ~node AS node))"
    return edges.selectExpr(
        f"inline(slice({edge_and_mirror}, 1, if(node < {twins_below}, 2, 1)))"
    )


def _build_star_edges(postings: DataFrame) -> DataFrame:
    """Build an edge from each bucket's smallest node (the ``hub``) to every other ``node`` in the bucket."""
    hubs = postings.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("members")
    )
    joined = salted_join(
        postings, checkpoint_and_cleanup(hubs.where("members > 1")), "bucket", "node"
    )
    return joined.where("node != hub").select("hub", "node")


def _confirmed(stars: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Keep the edges whose full sets have a Jaccard similarity of at least ``min_percent``."""
    degrees = stars.groupBy("hub").agg(F.count("*").alias("members"))
    hub_sets = sets.selectExpr("node AS hub", "shingles AS hub_shingles")
    pairs = salted_join(
        stars.join(sets, "node"), hub_sets, "hub", "node", sizes=degrees
    )
    overlap = "size(array_intersect(shingles, hub_shingles))"
    size_sum = "size(shingles) + size(hub_shingles)"
    return pairs.where(
        f"{100 + min_percent}L * {overlap} >= {min_percent}L * ({size_sum})"
    ).select("hub", "node")


def _find_unmerged_stars(stars: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``hub``, ``node`` and ``component`` for all spokes of hubs whose spokes span multiple components."""
    spokes = stars.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    is_unmerged = (F.min("component") != F.max("component")).alias("divided")
    hubs = checkpoint_and_cleanup(
        spokes.groupBy("hub")
        .agg(is_unmerged, F.count("*").alias("members"))
        .where("divided")
    )
    return salted_join(spokes, hubs, "hub", "node").select("hub", "node", "component")
