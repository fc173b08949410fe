"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, so no hash ring or lookup table is needed. Going from n
to n + 1 shards moves 1 / (n + 1) of the rows, all of them to the new shard.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerload.llm.frames import (
    unique_column_name,
    get_stripe_count,
    unit_hash,
    with_prefix_sum,
)
from layerload.llm.tasks import ship_package

# Multiplier of the linear congruential generator used in the original paper.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard for each unsigned 64-bit key: its last jump target below ``num_shards``."""
    shard_ids = np.zeros(len(keys), np.int32)
    active, state = np.arange(len(keys)), keys
    while len(active):
        state = state * _MULTIPLIER + np.uint64(1)
        next_shards = (
            (shard_ids[active] + 1.0)
            * (float(1 << 31) / ((state >> np.uint64(33)) + 1.0))
        ).astype(np.int64)
        in_range = next_shards < num_shards
        active, state = active[in_range], state[in_range]
        shard_ids[active] = next_shards[in_range]
    return shard_ids


def with_shard(
    df: DataFrame, num_shards: int, *, key: str = "doc_id", name: str = "shard"
) -> DataFrame:
    """Add a zero-based shard column without a shuffle.

    Keys are hashed as strings, so widening the key type does not change shard assignments.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    ship_package(df.sparkSession)

    @F.arrow_udf("int")
    def compute_shard(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    # Coalesce makes the column non-nullable, so a later join's null check does not evaluate the UDF again.
    return df.withColumn(
        name, F.coalesce(compute_shard(F.xxhash64(F.col(key).cast("string"))), F.lit(0))
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key: str = "doc_id",
    spread_by: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Slots are ordered by a seeded hash of the key, so each shard is in pseudorandom order, and rows that do not move
    keep their relative order when shards are added. Slots are computed per stripe, so no task numbers an entire shard.

    All rows and columns are preserved, except that existing ``shard`` and ``slot`` columns are replaced. Null is a
    valid key. Rows with the same key go to the same shard and get adjacent slots unless they differ in the
    ``spread_by`` columns, which salt a hot key across all stripes of its shard. Empty input returns no rows.
    """
    sort_hash = unit_hash(F.lit(seed), F.col(key).cast("string"), *spread_by)
    stripe_col = unique_column_name(df, "stripe")
    sharded = with_shard(df, num_shards, key=key)
    striped = sharded.withColumn(
        stripe_col, F.floor(sort_hash * get_stripe_count(df.sparkSession))
    )
    return with_prefix_sum(
        striped, "slot", F.lit(1), ["shard"], stripe_col, [sort_hash, key]
    ).drop(stripe_col)


def write_shards(
    df: DataFrame,
    folder: str,
    num_shards: int,
    *,
    key: str = "doc_id",
    spread_by: Sequence[str] = (),
    seed: int = 0,
) -> None:
    """Assign shards and slots, then write Parquet partitioned by shard, in files of Spark's advisory partition size."""
    assigned = assign_shards(
        df, num_shards, key=key, spread_by=spread_by, seed=seed
    ).hint("rebalance", "shard")
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def find_rows_to_move(
    sharded: DataFrame, num_shards: int, *, key: str = "doc_id"
) -> DataFrame:
    """Return the rows whose ``shard`` changes when resharding to ``num_shards``, with the target in ``new_shard``."""
    return with_shard(sharded, num_shards, key=key, name="new_shard").filter(
        F.col("new_shard") != F.col("shard")
    )
