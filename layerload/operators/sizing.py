"""Size-based heuristics for broadcasting, bucketing and repartitioning DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from layerload.schema import INTEGER_TYPES
from layerload.session import materialize

# Spark's minimum file split size, and the minimum input per task for parallel parsing to be worthwhile.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 128 << 10
_MAX_TASKS = 16


def estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a frame is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def max_broadcast_keys(keys_df: DataFrame) -> int:
    """Return how many rows of integer keys fit within the broadcast threshold, or 0 if their width is unknown."""
    is_fixed_width = all(dtype in INTEGER_TYPES for _, dtype in keys_df.dtypes)
    return (
        max(_get_broadcast_threshold(keys_df), 0) // (8 * (len(keys_df.columns) + 1))
        if is_fixed_width
        else 0
    )


def estimate_bucket_count(month_df: DataFrame) -> int:
    """Estimate the bucket count from a monthly partition: one per GB, at least one per core, up to Spark's limit."""
    spark = month_df.sparkSession
    num_buckets = max(
        estimate_size_bytes(month_df) >> 30, spark.sparkContext.defaultParallelism
    )
    return min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def materialize_for_stats(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame whose size is likely overestimated, so that join planning uses its actual size."""
    return df if fits_broadcast(df) else materialize(df)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small, highly compressed input so that expensive text processing does not run on a single core.

    An input that already has enough splits is never shuffled.
    """
    size_bytes = estimate_size_bytes(df)
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_BYTES_PER_TASK,
        _MAX_TASKS,
    )
    too_few_splits = (
        2 * (size_bytes // _MIN_SPLIT_BYTES + 1) <= num_tasks
        and 2 * len(df.inputFiles()) <= num_tasks
    )
    return df.repartition(num_tasks) if too_few_splits else df
