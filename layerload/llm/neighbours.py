"""Approximate nearest neighbour search by Euclidean distance, using a k-means tree with a calibrated probe count.

The tree is fitted on a bounded sample and every vector is stored with its leaf id. At search time, vectors are ordered
by leaf and partitioned into equal-sized cells, so a skewed leaf is split across many cells. Each query is routed to the
cells of the leaves it probes, and each task compares one cell with one bounded block of queries. Neither the vectors
nor the queries are broadcast or collected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerload.llm.frames import unit_hash
from layerload.llm.kmeans_tree import KMeansTree
from layerload.llm.tasks import lengths_to_offsets, concat_ranges, ship_package
from layerload.session import create_empty_df, materialize, create_small_df

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_MATCH_ARROW_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)
_QUERIES_PER_BLOCK = 1024


@dataclass(frozen=True)
class IndexSettings:
    """Index parameters. ``sample_rows`` caps the training sample, and therefore the tree size. A leaf holds up to
    ``leaf_points`` sampled points. ``calibration_rows`` caps the number of vectors whose exact neighbours are computed.
    """

    branching: int = 16
    leaf_points: int = 32
    sample_rows: int = 20_000
    calibration_rows: int = 200
    cell_rows: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class Calibration:
    """The ``recall`` measured on the calibration sample when probing ``visits`` of the index's ``leaves``."""

    visits: int
    leaves: int
    recall: float


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        F.col(vec_id).cast("long").alias("vec_id"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _deduplicate_vectors(rows: DataFrame, dimensions: int) -> DataFrame:
    return (
        rows.filter(F.size("vector") == dimensions)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _sample(rows: DataFrame, count: int, size: int, salt: str) -> pa.Table:
    """Sample up to ``size`` of the ``count`` rows deterministically, regardless of partitioning."""
    sample_key = unit_hash(F.lit(salt), "vec_id")
    return (
        rows.filter(sample_key < 2 * size / count)
        .orderBy(sample_key)
        .limit(size)
        .toArrow()
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _find_k_nearest(
    queries: pa.Table, rows: pa.Table | pa.RecordBatch, tiles: list[tuple], k: int
) -> pa.Table:
    """Return each query's ``k`` nearest rows within its tiles, where a tile is a (query indices, row indices) pair.

    Matrix products shortlist the candidates up to the k-th distance plus a rounding tolerance. The shortlist is then
    re-ranked by exact distance.
    """
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = rows["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries["vector"])
    points = _to_matrix(rows["vector"])
    squared_norms = np.square(points).sum(axis=1)
    approx_scores = np.full((len(query_vectors), len(points)), np.inf)
    for query_idx, row_idx in tiles:
        approx_scores[np.ix_(query_idx, row_idx)] = np.nan_to_num(
            squared_norms[row_idx] - 2 * query_vectors[query_idx] @ points[row_idx].T
        )
    approx_scores[query_ids[:, None] == vec_ids] = np.inf
    kth = min(k, len(points)) - 1
    cutoffs = np.partition(approx_scores, kth, axis=1)[:, kth] + 1e-12 * (
        squared_norms.max() + np.square(query_vectors).sum(axis=1)
    )

    candidate_masks = (approx_scores <= cutoffs[:, None]) & (approx_scores < np.inf)
    matches = []
    for query_id, query, mask in zip(
        query_ids, query_vectors, candidate_masks, strict=True
    ):
        shortlist = np.flatnonzero(mask)
        distances = np.sqrt(np.square(points[shortlist] - query).sum(axis=1))
        top_k = np.lexsort((vec_ids[shortlist], distances))[:k]
        matches.append(
            (np.full(len(top_k), query_id), vec_ids[shortlist[top_k]], distances[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*matches, strict=True)],
        schema=_MATCH_ARROW_SCHEMA,
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class TreeIndex:
    """A k-means tree index that stores each valid vector of a table with its leaf id.

    Rows with a null id are excluded as both candidates and queries, as are vectors that are null, empty or zero,
    contain a null or non-finite component, or differ from the most common dimension. Duplicate ids resolve to the
    smallest vector. An index built on an empty table returns no matches. Other columns are ignored.
    """

    def __init__(
        self,
        vectors: DataFrame,
        settings: IndexSettings | None = None,
        vec_id: str = "vec_id",
        vector: str = "embedding",
    ):
        self.settings = settings = settings or IndexSettings()
        self._spark = vectors.sparkSession
        self._columns = (vec_id, vector)
        ship_package(self._spark)
        valid_df = _filter_valid_vectors(vectors, vec_id, vector)
        dimension_counts = valid_df.groupBy(F.size("vector").alias("length")).agg(
            F.count_distinct("vec_id").alias("ids")
        )
        self.dimensions, self.size = dimension_counts.orderBy(
            F.desc("ids"), "length"
        ).first() or (0, 0)
        if not self.size:
            return
        deduped_df = _deduplicate_vectors(valid_df, self.dimensions)
        sample = _to_matrix(
            _sample(
                deduped_df, self.size, settings.sample_rows, f"fit {settings.seed}"
            )["vector"]
        )
        self.tree = KMeansTree.fit(
            sample, settings.branching, settings.leaf_points, settings.seed
        )
        self._shared_tree = broadcast_tree = self._spark.sparkContext.broadcast(
            self.tree
        )

        @F.arrow_udf("int")
        def assign_leaves(batch: pa.Array) -> pa.Array:
            return pa.array(broadcast_tree.value.leaves_of(_to_matrix(batch)))

        self._rows = materialize(deduped_df.withColumn("leaf", assign_leaves("vector")))
        leaf_counts = self._rows.groupBy("leaf").count().toArrow()
        self._leaf_rows = np.zeros(len(self.tree.children), np.int64)
        self._leaf_rows[leaf_counts["leaf"].to_numpy()] = leaf_counts[
            "count"
        ].to_numpy()

    def calibrate(self, k: int, recall: float) -> Calibration:
        """Find the fewest leaves to probe to reach the target ``recall`` on a sample of the index.

        Ground truth comes from one full scan. The measured recall must exceed the target by its standard error.
        """
        if self.size < 2:
            return Calibration(1, self.size, 1.0)
        sample = _sample(
            self._rows,
            self.size,
            self.settings.calibration_rows,
            f"calibrate {self.settings.seed}",
        )
        ground_truth = (
            self._rows.join(F.broadcast(self._exact(sample, k)), "vec_id")
            .select("query_id", "leaf")
            .toArrow()
        )
        query_ids = ground_truth["query_id"].to_numpy()
        true_leaves = ground_truth["leaf"].to_numpy()

        recall_curves = []
        for query_id, query in zip(
            sample["vec_id"].to_numpy(), _to_matrix(sample["vector"]), strict=True
        ):
            hits_per_leaf = np.bincount(
                true_leaves[query_ids == query_id], minlength=len(self._leaf_rows)
            )
            probe_order = [
                leaf
                for leaf in self.tree.best_bins_first(query)
                if self._leaf_rows[leaf]
            ]
            recall_curves.append(
                np.cumsum(hits_per_leaf[probe_order]) / hits_per_leaf.sum()
            )
        mean_recall = np.mean(recall_curves, axis=0)
        std_error = np.std(recall_curves, axis=0) / math.sqrt(len(recall_curves))
        target_idx = int(np.argmax(mean_recall - std_error >= min(recall, 1.0)))
        return Calibration(
            target_idx + 1, len(mean_recall), float(mean_recall[target_idx])
        )

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Find each query's ``k`` nearest neighbours by probing ``visits`` leaves, or more if needed to find ``k``.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact distance as ``score``; ties go to the smaller
        id. Queries use the same columns as the indexed table and never match the row with their own id.
        """
        if not self.size:
            return _rank_top_k(create_empty_df(self._spark, _MATCH_SCHEMA), k)
        probes = materialize(
            self._probes(
                _deduplicate_vectors(
                    _filter_valid_vectors(queries, *self._columns), self.dimensions
                ),
                k,
                visits,
            )
        )
        block_counts = materialize(
            probes.groupBy("cell").agg(
                F.ceil(F.count("*") / _QUERIES_PER_BLOCK).alias("blocks")
            )
        )
        salted_probes = probes.join(block_counts, "cell").withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
        )
        cells = self._cells().join(block_counts.toDF("cell", "copies"), "cell")
        replicated_cells = cells.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
        )

        def search_cell(query_block: pa.Table, rows: pa.Table) -> pa.Table:
            if not len(query_block) or not len(rows):
                return _MATCH_ARROW_SCHEMA.empty_table()
            leaf_lists = query_block["leaves"].combine_chunks()
            query_idx = pc.list_parent_indices(leaf_lists).to_numpy()
            probed_leaves = leaf_lists.flatten().to_numpy()
            row_leaves = rows["leaf"].to_numpy()
            tiles = [
                (query_idx[probed_leaves == leaf], np.flatnonzero(row_leaves == leaf))
                for leaf in np.unique(probed_leaves)
            ]
            return _find_k_nearest(query_block, rows, tiles, k)

        cogrouped = salted_probes.groupBy("cell", "block").cogroup(
            replicated_cells.groupBy("cell", "block")
        )
        return _rank_top_k(cogrouped.applyInArrow(search_cell, _MATCH_SCHEMA), k)

    def _exact(self, queries: pa.Table, k: int) -> DataFrame:
        chunk_size = self.settings.cell_rows

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch.slice(offset, chunk_size)
                for batch in batches
                for offset in range(0, len(batch), chunk_size)
            ):
                yield from _find_k_nearest(
                    queries,
                    chunk,
                    [(np.arange(len(queries)), np.arange(len(chunk)))],
                    k,
                ).to_batches()

        return _rank_top_k(self._rows.mapInArrow(scan_partition, _MATCH_SCHEMA), k)

    def _cells(self) -> DataFrame:
        offsets = lengths_to_offsets(self._leaf_rows).tolist()
        sizes = self._leaf_rows.tolist()
        leaf_ranges = [
            {"leaf": leaf, "first": offsets[leaf], "rows": size}
            for leaf, size in enumerate(sizes)
        ]
        layout = F.broadcast(
            create_small_df(self._spark, leaf_ranges, "leaf int, first long, rows long")
        )
        cell = F.floor(
            (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("rows")))
            / self.settings.cell_rows
        )
        return self._rows.join(layout, "leaf").select(
            cell.alias("cell"), "leaf", "vec_id", "vector"
        )

    def _probes(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return one row per query and cell, listing the leaves to probe in that cell."""
        broadcast_tree = self._shared_tree
        leaf_sizes = self._leaf_rows
        offsets = lengths_to_offsets(self._leaf_rows)
        first_cells = offsets[:-1] // self.settings.cell_rows
        cell_counts = (offsets[1:] - 1) // self.settings.cell_rows - first_cells + 1

        def select_leaves(query: np.ndarray) -> np.ndarray:
            leaves, num_candidates = [], 0
            for leaf in filter(
                leaf_sizes.__getitem__, broadcast_tree.value.best_bins_first(query)
            ):
                leaves.append(leaf)
                num_candidates += leaf_sizes[leaf]
                if len(leaves) >= visits and num_candidates > k:
                    break
            return np.sort(np.int32(leaves))

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx, leaves in enumerate(
                    map(select_leaves, _to_matrix(batch["vector"]))
                ):
                    cells, starts = np.unique(
                        concat_ranges(first_cells[leaves], cell_counts[leaves]),
                        return_index=True,
                    )
                    leaves = np.repeat(leaves, cell_counts[leaves])
                    replicas = batch.take(np.full(len(cells), row_idx)).append_column(
                        "cell", pa.array(cells)
                    )
                    yield replicas.append_column(
                        "leaves",
                        pa.ListArray.from_arrays([*starts, len(leaves)], leaves),
                    )

        return queries.mapInArrow(
            route_queries,
            "vec_id long, vector array<double>, cell long, leaves array<int>",
        )
