"""Tests that shard assignment depends only on the key, is balanced, and moves rows only to a newly added shard."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from layerload.llm.queries import shard_documents
from layerload.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_move,
    write_shards,
)
from tests.helpers import collect_sorted_rows, settings
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, add_conflicting_columns

KEYS = np.random.default_rng(1).integers(0, 1 << 64, 50_000, np.uint64)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 2, 24, 100_000])
def test_vectorized_jump_hash_matches_scalar_reference(shards):
    assert jump_hash(KEYS[:500], shards).tolist() == [
        reference_jump_hash(key, shards) for key in KEYS[:500].tolist()
    ]


@pytest.mark.parametrize("shards", [1, 7, 24])
def test_resharding_is_balanced_and_moves_keys_only_to_new_shard(shards):
    before = jump_hash(KEYS, shards)
    after = jump_hash(KEYS, shards + 1)
    assert set(after[before != after]) == {shards}
    assert np.bincount(after) == pytest.approx(len(KEYS) / (shards + 1), rel=0.1)


def test_adding_shard_preserves_row_order_in_existing_shards(
    spark, tmp_path, no_broadcast
):
    df = spark.range(2000).selectExpr("CAST(id AS int) AS doc_id")
    write_shards(df, str(tmp_path / "shards"), 4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    resharded_df = assign_shards(spark.range(2000).toDF("doc_id"), 5)
    assert_contiguous_slots(written_df.collect())
    moved_ids = {row.doc_id for row in find_rows_to_move(written_df, 5).collect()}
    before, after = (
        [row.doc_id for row in sharded_df.orderBy("shard", "slot").collect()]
        for sharded_df in (written_df, resharded_df)
    )
    assert [doc_id for doc_id in before if doc_id not in moved_ids] == after[
        : -len(moved_ids)
    ]


def test_handles_edge_case_rows(spark):
    docs = add_conflicting_columns(
        documents(
            spark,
            [
                *enumerate(EDGE_CASE_TEXTS),
                *[(None, "a"), (3, "b")] * 20,
                (99, "long " * 500_000),
            ],
        )
    )
    sharded_df = assign_shards(docs, 3)
    assert sharded_df.columns == docs.columns
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        docs.drop("shard", "slot")
    )
    rows = sharded_df.select("doc_id", "shard", "slot").collect()
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert_contiguous_slots(rows)
    assert assign_shards(documents(spark, []), 3).collect() == []
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(docs, 0)


def test_hot_key_maps_to_one_shard_with_slots_assigned_across_tasks(spark):
    docs = documents(spark, [(None, f"text {n}") for n in range(2000)])
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = (
            assign_shards(docs, 24, spread_by=["text"])
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert len(rows) == 2000 and len({row.shard for row in rows}) == 1
    assert_contiguous_slots(rows)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3


def test_job_assigns_every_document_to_a_shard(
    spark, larger_sample_dir, sample_documents
):
    rows = shard_documents(spark, larger_sample_dir).collect()
    expected = {}
    for doc_id, document in sample_documents.items():
        expected[doc_id] = (
            len(document["text"].encode()) + 8,
            zlib.crc32(document["text"].encode()),
        )
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    assert {row.shard for row in rows} == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}
    assert_contiguous_slots(rows)
