"""Exact Jaccard similarity join on token sets, limited to the links needed to merge separate clusters.

Each set has a ``bag`` id and its ``tokens``. Prefix filtering first prunes nearly all candidate pairs, such as those
that share only one passage. Where few candidates remain, they are verified pairwise. Where many sets are close to the
similarity threshold, filtering cannot separate them, so they are compared in tiles of bounded size, each of which
emits only a spanning forest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerload.llm.components import connected_components, with_component
from layerload.llm.frames import Store, aggregate_by_key

# A token is dense if it would generate more than this many candidate pairs per set containing it.
_PAIRS_PER_HOLDER = 32

# A tile is a pair of blocks, each of about this many tokens. A minimum weight per set limits the sets per block.
_BLOCK_TOKENS, _LEAST_WEIGHT = 1 << 19, 1 << 10
_TOKENS_PER_PRODUCT = 4096


def verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct (``bag``, ``other``) pairs whose Jaccard similarity is at least ``threshold``."""
    sets = sets.select("bag", "tokens")
    joined = (
        pairs.distinct()
        .join(sets, "bag")
        .join(sets.toDF("other", "other_tokens"), "other")
    )
    overlap = F.size(F.array_intersect("tokens", "other_tokens"))
    total_size = F.size("tokens") + F.size("other_tokens")
    return joined.filter(overlap * (1 + threshold) >= threshold * total_size).select(
        "bag", "other"
    )


def find_cross_cluster_links(
    sets: DataFrame, threshold: float, store: Store
) -> DataFrame:
    """Return enough (``bag``, ``other``) links to connect all clusters (``label``) that contain similar sets."""
    prefixes = _build_prefix_index(sets, threshold, store)
    cluster_stats = prefixes.groupBy("token", "label").agg(
        F.count("*").cast("double").alias("holders"),
        F.count_if("leads").alias("leaders"),
        F.min("bag").alias("first"),
    )
    pair_count = F.sum("holders") * F.sum("leaders") - F.sum(
        F.col("holders") * F.col("leaders")
    )
    token_stats = cluster_stats.groupBy("token").agg(
        (pair_count / F.sum("holders")).alias("pairs"), F.min("first").alias("first")
    )
    dense_tokens = store(token_stats.filter(F.col("pairs") > _PAIRS_PER_HOLDER))
    links = verify_pairs(
        _generate_candidate_pairs(
            prefixes.join(dense_tokens, "token", "left_anti"), store
        ),
        sets,
        threshold,
    )
    if dense_tokens.isEmpty():
        return links
    edges = store(
        prefixes.join(dense_tokens, "token").select("bag", "first").distinct()
    )
    dense_components = with_component(
        edges.select("bag").distinct(),
        connected_components(edges, store),
        "bag",
        "crowd",
    )
    return links.union(
        _find_links_blockwise(store(sets.join(dense_components, "bag")), threshold)
    )


def _build_prefix_index(sets: DataFrame, threshold: float, store: Store) -> DataFrame:
    """Index each set's prefix: the tokens that could be its first match with a similar set, in rarest-first order.

    The overlap of two sets is at most the suffix length of each from that token on, which gives an upper bound on the
    size of a matching set (``reach``). ``leads`` is true if the set can be the smaller one in such a pair. Tokens of a
    shared passage sort late, where the bound is too low for any match. Tokens found in only one cluster are excluded
    because they cannot match across clusters.
    """
    postings = sets.select("bag", "label", F.size("tokens").alias("size"), "tokens")
    postings = postings.withColumn("token", F.explode("tokens")).drop("tokens")
    token_stats = aggregate_by_key(
        postings,
        "token",
        F.count("*").alias("holders"),
        (F.min("label") < F.max("label")).alias("mixed"),
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("bag").orderBy(F.desc("holders"), "token")
    )
    prefixes = store(
        postings.join(token_stats.filter("mixed"), "token")
        .select(
            "token",
            "bag",
            "label",
            "size",
            (suffix_length * (1 + 1 / threshold) - F.col("size")).alias("reach"),
        )
        .filter(F.col("reach") >= threshold * F.col("size"))
    ).withColumn("leads", F.col("reach") >= F.col("size"))
    size_bounds = aggregate_by_key(
        prefixes.filter("leads"),
        "token",
        F.min("size").alias("least"),
        F.max("reach").alias("most"),
    )
    return store(
        prefixes.join(size_bounds, "token")
        .filter("size <= most AND least <= reach")
        .select(*prefixes.columns)
    )


def _generate_candidate_pairs(prefixes: DataFrame, store: Store) -> DataFrame:
    """Generate candidate pairs, joining to one row per token and cluster first to avoid pairs within large clusters."""
    smaller_sets = (
        prefixes.filter("leads")
        .drop("leads")
        .toDF("token", "other", "other_label", "other_size", "other_reach")
    )
    clusters = store(smaller_sets.select("token", "other_label").distinct())
    pairs = (
        prefixes.join(clusters, "token")
        .filter("label != other_label")
        .join(smaller_sets, ["token", "other_label"])
    )
    return pairs.filter(
        "other_size <= least(size, reach) AND size <= other_reach"
    ).select("bag", "other")


def _find_links_blockwise(sets: DataFrame, threshold: float) -> DataFrame:
    """Compare blocks pairwise in each dense component (``crowd``), skipping block pairs within its largest cluster."""
    weight = F.sum(
        F.greatest(F.size("tokens"), F.lit(_LEAST_WEIGHT)) / _BLOCK_TOKENS
    ).alias("weight")
    layout = aggregate_by_key(
        sets.groupBy("crowd", "label").agg(weight),
        "crowd",
        F.max_by("label", F.struct("weight", "label")).alias("largest"),
        F.ceil(F.max("weight")).alias("own_blocks"),
        F.ceil(F.sum("weight") - F.max("weight")).alias("other_blocks"),
    )
    in_largest = F.col("label") == F.col("largest")
    largest_blocks = F.col("own_blocks")
    other_blocks = F.col("other_blocks")
    block = F.when(
        in_largest, other_blocks + F.pmod(F.xxhash64("bag"), largest_blocks)
    ).otherwise(F.pmod(F.xxhash64("bag"), other_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest, other_blocks).otherwise(other_blocks + largest_blocks) - 1,
    )
    replicated = (
        sets.join(layout, "crowd")
        .withColumn("block", block)
        .withColumn("partner", F.explode(paired_blocks))
    )
    tiles = replicated.select(
        "crowd",
        "bag",
        "tokens",
        F.sort_array(F.array("block", "partner")).alias("tile"),
    )

    def find_tile_links(tile: pa.Table) -> pa.Table:
        bag_ids = tile["bag"].to_numpy()
        roots = _find_component_roots(
            _build_adjacency_matrix(tile["tokens"].combine_chunks(), threshold)
        )
        is_non_root = roots != np.arange(len(bag_ids))
        return pa.table(
            {"bag": bag_ids[is_non_root], "other": bag_ids[roots[is_non_root]]}
        )

    return tiles.groupBy("crowd", "tile").applyInArrow(
        find_tile_links, "bag long, other long"
    )


def _build_adjacency_matrix(sets: pa.ListArray, threshold: float) -> np.ndarray:
    """Return a boolean matrix of the set pairs that meet the Jaccard threshold, using incidence matrix products."""
    set_indices = pc.list_parent_indices(sets).to_numpy()
    sizes = pc.list_value_length(sets).to_numpy()
    _, token_indices, token_counts = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = (token_counts > 1)[token_indices]
    set_indices, (chunk_ids, columns) = set_indices[is_shared], np.divmod(
        np.cumsum(token_counts > 1)[token_indices[is_shared]], _TOKENS_PER_PRODUCT
    )
    overlaps = np.diag(sizes.astype(np.float64))
    for chunk_id in np.unique(chunk_ids):
        incidence = np.zeros((len(sets), _TOKENS_PER_PRODUCT), np.float32)
        incidence[
            set_indices[chunk_ids == chunk_id], columns[chunk_ids == chunk_id]
        ] = 1
        overlaps += incidence @ incidence.T
    return overlaps * (1 + threshold) >= threshold * (sizes[:, None] + sizes)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component. Every node must have a self-loop."""
    roots = np.arange(len(adjacency))
    while not np.array_equal(
        min_roots := np.where(adjacency, roots, len(roots)).min(axis=1), roots
    ):
        roots = min_roots[min_roots]
    return roots
