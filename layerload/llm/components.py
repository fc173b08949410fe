"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerload.llm.frames import Store, aggregate_by_key


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_child", "end")
    )
    node_stats = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("edges")
    )
    return node_stats.filter("is_child = 1 AND edges > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood, including itself."""
    min_neighbors = aggregate_by_key(
        edges, "node", F.min("root").alias("smallest")
    ).withColumnRenamed("node", "root")
    return edges.join(min_neighbors, "root", "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its smallest neighbor."""
    joined = edges.join(
        aggregate_by_key(edges, "node", F.min("root").alias("smallest")), "node"
    )
    child = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        child.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def connected_components(pairs: DataFrame, store: Store) -> DataFrame:
    """Map each ``node`` in a two-column integer edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. Each iteration is materialized; the iteration count is logarithmic in path length.
    """
    ordered = pairs.select(
        F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias("root")
    )
    edges = store(ordered.filter("node != root"))
    while not _is_star_forest(edges):
        edges = store(_large_star(_small_star(edges)).distinct())
    return edges


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    """Add each row's component root as ``root_col``, defaulting to the node itself if it has no smaller root."""
    return df.join(components.toDF(node_col, root_col), node_col, "left").withColumn(
        root_col, F.coalesce(root_col, node_col)
    )
