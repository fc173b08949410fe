"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word-shingle multisets.

1. Compute a BagMinHash signature for each text and split it into LSH bands. Identical multisets are deduplicated into
   one *bag*.
2. Bucket the bags by band key and compare each bag exactly with its bucket's pivot, the member with the most collisions
   overall. This is linear in the bucket size and usually connects the whole bucket.
3. If a bucket's non-pivot members still span several clusters, links may be missing. ``set_links`` finds them exactly,
   without pairing documents that only share a passage or are already in the same cluster.

Buckets are never capped in size or collected into a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerload.llm.bag_minhash import (
    ShingleBags,
    compute_band_keys,
    build_shingle_bags,
    compute_signatures,
)
from layerload.llm.components import connected_components, with_component
from layerload.llm.frames import (
    Store,
    broadcast_if_small,
    aggregate_by_key,
    scratch_tables,
    unique_column_name,
)
from layerload.llm.set_links import find_cross_cluster_links, verify_pairs
from layerload.llm.tasks import lengths_to_offsets, ship_package, iter_text_chunks
from layerload.schema import quoted
from layerload.session import materialize

# Small enough for the working arrays to fit in the CPU cache, even when the texts are very short.
_CHUNK_BYTES, _CHUNK_ROWS = 1 << 19, 512

# Floating-point tolerance, so that pairs exactly at the threshold are not lost to rounding.
_EPSILON = 1e-12


def _bag_ids(bags: ShingleBags) -> pa.Array:
    return pa.array(bags.digests(), mask=bags.sizes == 0)


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links texts whose shingle multisets (``shingle_words`` lowercase words each) have similarity >= ``threshold``.

    Every link is verified exactly, and clusters are the connected components of the links. A pair with similarity s
    shares no band with probability ``(1 - s ** band_rows) ** bands``: by default 5e-5 at 0.8 and 2e-10 at 0.9. Shingles
    and multisets are identified by 64-bit hashes.

    A text shorter than one shingle matches only texts with the same words. Null texts, texts without words and rows
    with a null id never match. Each row is matched on its own text, even if its id is duplicated. Texts are never
    truncated, and empty input returns no rows.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5
    doc_id: str = "doc_id"
    text: str = "text"

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``class_id``, the smallest id in its cluster. Other columns are ignored."""
        return self._memberships(docs).select("doc_id", "class_id")

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping the full row with the smallest id per cluster and all rows with a null id.

        Ties on the smallest id are broken deterministically. A duplicate is dropped even if another text with the same
        id is kept. Rows without words are kept once per id and text.
        """
        join_key = unique_column_name(docs, "decided")
        memberships = self._memberships(docs).filter("doc_id IS NOT NULL")
        is_canonical = F.max(F.col("doc_id") == F.col("class_id")).alias("leads")
        id_stats = memberships.groupBy(F.col("doc_id").alias(join_key)).agg(
            is_canonical, F.count("*").alias("rows")
        )
        flagged_ids = materialize(id_stats.filter("NOT leads OR rows > 1"))
        same_id = F.col(self.doc_id) == F.col(join_key)
        kept_docs = docs.join(
            broadcast_if_small(flagged_ids.select(join_key)), same_id, "left_anti"
        )
        ambiguous_ids = flagged_ids.filter("leads")
        if ambiguous_ids.isEmpty():
            return kept_docs
        ambiguous_ids = broadcast_if_small(ambiguous_ids.select(join_key))
        canonical_members = memberships.filter("doc_id = class_id").join(
            ambiguous_ids.toDF("doc_id"), "doc_id", "left_semi"
        )
        return kept_docs.union(
            self._one_per_class(
                docs.join(ambiguous_ids, same_id, "left_semi"), canonical_members
            )
        )

    def _memberships(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``class_id`` per row, plus ``bag`` and component ``label`` for matchable rows."""
        ship_package(docs.sparkSession)
        text_df = docs.select(
            F.col(self.doc_id).cast("long").alias("doc_id"),
            F.col(self.text).alias("text"),
        )
        with scratch_tables(docs.sparkSession) as store:
            signatures = store(
                text_df.mapInArrow(
                    self._sign, "doc_id long, bag long, size long, bands array<long>"
                )
            )
            bag_aggs = [F.first(name).alias(name) for name in ("size", "bands")]
            bags = store(
                signatures.dropna()
                .groupBy("bag")
                .agg(F.min("doc_id").alias("doc_id"), *bag_aggs)
            )
            labelled = with_component(
                bags.select("bag", "doc_id"),
                self._components(text_df, bags, store),
                "bag",
                "label",
            )
            cluster_ids = aggregate_by_key(
                labelled, "label", F.min("doc_id").alias("class_id")
            )
            clusters = labelled.join(cluster_ids, "label").select(
                "bag", "label", "class_id"
            )
            singletons = signatures.filter("bag IS NULL OR doc_id IS NULL").select(
                "doc_id", F.col("doc_id").alias("class_id")
            )
            memberships = (
                signatures.select("doc_id", "bag").dropna().join(clusters, "bag")
            )
            return materialize(
                memberships.unionByName(singletons, allowMissingColumns=True)
            )

    def _one_per_class(
        self, docs: DataFrame, canonical_members: DataFrame
    ) -> DataFrame:
        """Select each cluster's canonical row among rows that share an id, recomputing bags to tell them apart."""
        bag_col, row_number_col, canonical_col = (
            unique_column_name(docs, name) for name in ("bag", "place", "leader")
        )

        @F.arrow_udf("long")
        def compute_bag_ids(texts: pa.Array) -> pa.Array:
            chunks = iter_text_chunks(texts, _CHUNK_BYTES)
            return pa.concat_arrays(
                [
                    _bag_ids(build_shingle_bags(chunk, self.shingle_words))
                    for _, chunk in chunks
                ]
            )

        row_json = F.to_json(F.struct(*map(quoted, docs.columns)))
        dedup_window = Window.partitionBy(
            self.doc_id, F.coalesce(bag_col, F.xxhash64(self.text))
        ).orderBy(row_json)
        ranked = docs.withColumn(bag_col, compute_bag_ids(self.text)).withColumn(
            row_number_col, F.row_number().over(dedup_window)
        )
        canonical_keys = canonical_members.groupBy("doc_id", "label").agg(
            F.xxhash64("doc_id", F.min("bag")).alias(canonical_col)
        )
        is_canonical = F.xxhash64(F.col(self.doc_id).cast("long"), bag_col) == F.col(
            canonical_col
        )
        return (
            ranked.filter(F.col(row_number_col) == 1)
            .join(canonical_keys.select(canonical_col), is_canonical, "left_semi")
            .drop(bag_col, row_number_col)
        )

    def _bags_of(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, ShingleBags]]:
        for batch in batches:
            for chunk in (
                batch.slice(offset, _CHUNK_ROWS)
                for offset in range(0, len(batch), _CHUNK_ROWS)
            ):
                for offset, texts in iter_text_chunks(chunk["text"], _CHUNK_BYTES):
                    yield chunk["doc_id"].slice(offset, len(texts)), build_shingle_bags(
                        texts, self.shingle_words
                    )

    def _sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, bags in self._bags_of(batches):
            band_keys = compute_band_keys(
                compute_signatures(bags, self.bands * self.band_rows), self.bands
            )
            bands = pa.ListArray.from_arrays(
                np.arange(len(doc_ids) + 1) * self.bands, band_keys.ravel()
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "bag": _bag_ids(bags),
                    "size": bags.sizes,
                    "bands": bands,
                }
            )

    def _spell_out(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, bags in self._bags_of(batches):
            tokens = pa.ListArray.from_arrays(
                lengths_to_offsets(bags.sizes), bags.tokens()
            )
            yield pa.record_batch({"bag": bags.digests(), "tokens": tokens})

    def _components(
        self, text_df: DataFrame, bags: DataFrame, store: Store
    ) -> DataFrame:
        bucket_entries = bags.select("bag", F.explode("bands").alias("bucket"))
        shared_buckets = aggregate_by_key(
            bucket_entries, "bucket", F.count("*").alias("crowd")
        ).filter("crowd > 1")
        collisions = bucket_entries.join(shared_buckets, "bucket").join(
            bags.drop("bands"), "bag"
        )
        members = store(
            collisions.withColumn(
                "collisions", F.sum("crowd").over(Window.partitionBy("bag"))
            )
        )

        # Multisets are larger than their texts, so recompute them instead of storing them, and only for colliding bags.
        candidate_ids = broadcast_if_small(store(members.select("doc_id").distinct()))
        candidate_tokens = text_df.join(
            candidate_ids, "doc_id", "left_semi"
        ).mapInArrow(self._spell_out, "bag long, tokens array<long>")
        bag_tokens = store(candidate_tokens.dropDuplicates(["bag"]))

        pivots = aggregate_by_key(
            members,
            "bucket",
            F.max(F.struct("collisions", "bag", "size")).alias("pivot"),
        )
        non_pivots = store(
            members.select("bucket", "bag", "size")
            .join(pivots, "bucket")
            .filter("bag != pivot.bag")
        )
        threshold = self.threshold - _EPSILON
        size_filter = F.least("size", "pivot.size") >= threshold * F.greatest(
            "size", "pivot.size"
        )
        candidate_pairs = non_pivots.filter(size_filter).select(
            "bag", F.col("pivot.bag").alias("other")
        )
        components = connected_components(
            verify_pairs(candidate_pairs, bag_tokens, threshold), store
        )

        labelled = with_component(
            non_pivots.select("bucket", "bag"), components, "bag", "label"
        )
        multi_cluster_buckets = aggregate_by_key(
            labelled, "bucket", (F.min("label") < F.max("label")).alias("divided")
        ).filter("divided")
        unresolved_bags = store(
            labelled.join(multi_cluster_buckets, "bucket")
            .select("bag", "label")
            .distinct()
        )
        if unresolved_bags.isEmpty():
            return components
        links = store(
            find_cross_cluster_links(
                bag_tokens.join(unresolved_bags, "bag"), threshold, store
            )
        )
        return (
            components
            if links.isEmpty()
            else connected_components(components.union(links), store)
        )
