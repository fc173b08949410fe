"""Test that tree search reaches its calibrated recall and matches brute force when it visits every leaf."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from layerload.llm import neighbours
from layerload.llm.kmeans_tree import KMeansTree
from layerload.llm.neighbours import IndexSettings, TreeIndex
from layerload.llm.queries import find_nearest_vectors
from tests.helpers import assert_same_rows

SMALL_INDEX_SETTINGS = IndexSettings(
    branching=4, leaf_points=16, sample_rows=500, calibration_rows=100, cell_rows=128
)


def create_embeddings_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .selectExpr("*", "1 AS vector", "2 AS leaf", "3 AS score")
    )


def reference_nearest_neighbours(vectors: dict, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        distances = sorted(
            (math.dist(vectors[query_id], vector), n)
            for n, vector in vectors.items()
            if n != query_id
        )
        results += [
            (query_id, rank, n, distance)
            for rank, (distance, n) in enumerate(distances[:k], start=1)
        ]
    return results


def recall(actual, expected) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_traversal_starts_at_query_leaf_and_visits_each_leaf_once():
    points = np.random.default_rng(1).normal(size=(600, 5))
    tree = KMeansTree.fit(points, branching=4, leaf_points=10, seed=0)
    leaves = tree.leaves_of(points)
    assert np.bincount(leaves).max() <= 10
    for point, leaf in zip(points[:20], leaves, strict=False):
        order = list(tree.best_bins_first(point))
        assert order[0] == leaf and sorted(order) == sorted(set(leaves))


def test_clustered_vectors_reach_calibrated_recall_with_few_leaf_visits(
    spark, no_broadcast
):
    rng = np.random.default_rng(2)
    points = (
        rng.normal(size=(40, 12))[rng.integers(40, size=3000)]
        + rng.normal(size=(3000, 12)) / 3
    )
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = create_embeddings_df(spark, vectors.items())
    index = TreeIndex(embeddings_df, SMALL_INDEX_SETTINGS)
    calibration = index.calibrate(10, 0.95)
    assert calibration.recall >= 0.95 and calibration.visits < calibration.leaves / 3
    actual = index.search(
        embeddings_df.filter("vec_id % 20 = 0"), 10, calibration.visits
    ).collect()
    assert (
        recall(actual, reference_nearest_neighbours(vectors, range(0, 3000, 20), 10))
        >= 0.93
    )


def test_exhaustive_search_is_exact_with_ties_and_duplicates_spanning_cells(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_BLOCK", 16)
    points = 1e6 + np.random.default_rng(3).integers(1, 6, size=(900, 3))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = create_embeddings_df(spark, vectors.items())
    actual = (
        TreeIndex(embeddings_df, SMALL_INDEX_SETTINGS)
        .search(embeddings_df.filter("vec_id % 20 = 0"), 10, visits=1000)
        .collect()
    )
    assert_same_rows(
        actual, reference_nearest_neighbours(vectors, range(0, 900, 20), 10)
    )


def test_handles_edge_case_rows(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [0.0, 2.0], -3: [1.0, 0.0], 4: [5.0, 5.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    embeddings_df = create_embeddings_df(
        spark,
        [
            *valid_vectors.items(),
            *enumerate(invalid_vectors, 10),
            (None, [1.0, 1.0]),
            (4, [5.0, 5.0]),
            (4, [6.0, 0.0]),
        ],
    )
    index = TreeIndex(embeddings_df, IndexSettings(leaf_points=1))
    assert index.calibrate(10, 1.0).recall == 1.0
    assert_same_rows(
        index.search(embeddings_df, 10, visits=1).collect(),
        reference_nearest_neighbours(valid_vectors, valid_vectors, 10),
    )
    assert index.search(embeddings_df.limit(0), 10, visits=1).collect() == []


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0])]])
def test_index_without_candidates_returns_no_rows(spark, rows):
    index = TreeIndex(create_embeddings_df(spark, rows))
    assert (
        index.search(
            create_embeddings_df(spark, rows), 10, index.calibrate(10, 0.9).visits
        ).collect()
        == []
    )


def test_find_nearest_vectors_reaches_target_recall_with_exact_scores(
    spark, larger_sample_dir
):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in pq.read_table(f"{larger_sample_dir}/embeddings.parquet").to_pylist()
    }
    actual = find_nearest_vectors(spark, larger_sample_dir).collect()
    expected = reference_nearest_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    assert all(
        row.score
        == pytest.approx(math.dist(vectors[row.query_id], vectors[row.vec_id]), 1e-12)
        for row in actual
    )
