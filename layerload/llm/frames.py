"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerload.schema import quoted
from layerload.session import materialize, temporary_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Assumes rows of one or two integers, for which the broadcast hash table takes about 50 MB.
MAX_BROADCAST_KEYS = 1_000_000

_MAX_LOCAL_REPEATS = 16

Store = Callable[[DataFrame], DataFrame]


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Null input yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def unit_hash(*cols: Column | str) -> Column:
    """Hash the columns to a pseudo-random value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes a DataFrame to shared storage. The tables are deleted on exit."""
    with temporary_folder(spark) as temp_dir:
        table_ids = itertools.count()
        yield lambda df: materialize(df, f"{temp_dir}/{next(table_ids)}")


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Count a materialized table of integer keys and broadcast it if small, to avoid shuffling the texts."""
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by an integer key so that the result can be joined back to rows with skewed keys.

    Spark splits a skewed join only if both sides come directly from a shuffle, but would normally reuse the
    aggregation's partitioning. Grouping by the key's bitwise complement yields the same groups and prevents that reuse.
    """
    complement = F.bitwise_not(key)
    return (
        df.groupBy(complement.alias(key)).agg(*aggregates).withColumn(key, complement)
    )


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_stripe_count(spark: SparkSession) -> int:
    """Return the number of stripes needed to spread a large group evenly across shuffle partitions."""
    return 8 * _shuffle_partitions(spark)


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (must be positive), numbering the copies from 0 in ``index_col``.

    Rows with a large count are first split into chunks of sqrt(count) copies and repartitioned, so that no single task
    generates every copy. The input is scanned twice.
    """
    count = F.col(count_col)
    chunk_size = F.ceil(F.sqrt(count_col))
    low_count_df = df.filter(count <= _MAX_LOCAL_REPEATS).withColumn(
        index_col, F.explode(F.sequence(F.lit(0), count - 1))
    )
    chunks_df = df.filter(count > _MAX_LOCAL_REPEATS).withColumn(
        index_col, F.explode(F.sequence(F.lit(0), count - 1, chunk_size))
    )
    # The chunks are tiny until exploded, so set an explicit partition count to stop AQE from coalescing them.
    repartitioned_df = chunks_df.repartition(
        _shuffle_partitions(df.sparkSession), index_col
    )
    return low_count_df.union(
        repartitioned_df.withColumn(
            index_col,
            F.explode(
                F.sequence(index_col, F.least(F.col(index_col) + chunk_size, count) - 1)
            ),
        )
    )


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    group_cols: Sequence[str],
    stripe_col: str,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` within each group, ordered by ``stripe_col`` and then ``order_by``.

    Stripes are summed independently and only their totals are combined, so no task processes a whole group. The input
    is scanned twice and must be deterministic; ``group_cols`` and ``stripe_col`` must not contain nulls.
    """
    keys = [*group_cols, stripe_col]
    offset_col = unique_column_name(df, "before_stripe")
    totals_df = df.groupBy(*keys).agg(F.sum(amount).alias(offset_col))
    offsets_df = totals_df.withColumn(
        offset_col,
        F.sum(offset_col).over(Window.partitionBy(*group_cols).orderBy(stripe_col))
        - F.col(offset_col),
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sums_df = df.withColumn(
        output_col, F.sum(amount).over(running_window) - amount
    )
    return (
        local_sums_df.join(offsets_df, keys)
        .withColumn(output_col, F.col(output_col) + F.col(offset_col))
        .select(*map(quoted, local_sums_df.columns))
    )
