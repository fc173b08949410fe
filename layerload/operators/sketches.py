"""Approximate, bounded-memory aggregations for very large tables.

Each task builds a sketch of its own partition, so no input rows are shuffled. For table-wide results, the
sketches are merged in two stages so that no single task receives a sketch from every other task.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MERGE_GROUPS = 256
_HLL_BITS = 14
_KLL_SIZE = 8192
_MAX_TRACKED_ITEMS = 6000
_QUANTILE_ACCURACY = 2000


def _merge_group() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")


def estimate_distinct_counts(
    df: DataFrame, group_col: str, columns: Mapping[str, str], rows: str = "rows"
) -> DataFrame:
    """Return exact row counts and approximate distinct counts per group, plus a total row with null ``group_col``.

    ``columns`` maps each output name to an integer or string column. The standard error is about 0.8%.
    """
    dtypes = dict(df.dtypes)
    values = {
        name: F.col(c) if dtypes[c] == "string" else F.col(c).cast("bigint")
        for name, c in columns.items()
    }
    per_group_df = df.groupBy(group_col).agg(
        F.count("*").alias(rows),
        *(
            F.hll_sketch_agg(value, _HLL_BITS).alias(name)
            for name, value in values.items()
        ),
    )
    total_df = per_group_df.agg(
        F.coalesce(F.sum(rows), F.lit(0)).alias(rows),
        *(F.hll_union_agg(name).alias(name) for name in columns),
    )
    sketches_df = per_group_df.unionByName(total_df, allowMissingColumns=True)
    return sketches_df.withColumns(
        {name: F.hll_sketch_estimate(name) for name in columns}
    )


def estimate_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    quantiles: Mapping[str, float],
    rows: str = "rows",
) -> DataFrame:
    """Return the exact row count and the named quantiles per group, with a rank error of up to about 0.05%."""
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    per_group_df = df.groupBy(group_col).agg(
        F.count("*").alias(rows), estimates.alias("estimates")
    )
    return per_group_df.select(
        group_col,
        rows,
        *(F.col("estimates")[i].alias(name) for i, name in enumerate(quantiles)),
    )


def find_frequent_values(
    columns: Mapping[str, DataFrame], min_share: float
) -> DataFrame:
    """Find the integer values that account for about ``min_share`` or more of a column's non-null rows.

    ``columns`` maps a label to a single-column DataFrame. The result has ``key_column`` (the label), ``key_value``
    and ``estimated_rows``, whose error is below 0.05% of the column's row count. At most ``1 / min_share`` rows are
    returned per label.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError(f"min_share must lie between 0.001 and 1, not {min_share}")
    labelled_dfs = (
        df.toDF("value")
        .dropna()
        .select(F.lit(label).alias("key_column"), F.col("value").cast("bigint"))
        for label, df in columns.items()
    )
    grouped = (
        reduce(DataFrame.union, labelled_dfs)
        .select("*", _merge_group())
        .groupBy("key_column", "merge_group")
    )
    merged_df = (
        grouped.agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(value, {_MAX_TRACKED_ITEMS}) AS sketch"),
        )
        .groupBy("key_column")
        .agg(
            F.sum("rows").alias("rows"),
            F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS}) AS sketch"),
        )
    )
    top_k_df = merged_df.select(
        "key_column",
        "rows",
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {int(1 / min_share)})")),
    )
    frequent_df = top_k_df.filter(F.col("count") >= F.col("rows") * min_share)
    return frequent_df.select(
        "key_column",
        F.col("item").alias("key_value"),
        F.col("count").alias("estimated_rows"),
    )


def estimate_key_splits(df: DataFrame, key_col: str, num_ranges: int) -> DataFrame:
    """Return bounds (``split_no``, ``upper_id``) that split an integer key into ranges of nearly equal row count.

    The sketch ranks 64-bit integers, so it is unaffected by gaps or very large ids. The rank error of a bound is at
    most about 0.04%. An empty table yields no bounds.
    """
    if num_ranges < 2:
        raise ValueError(
            f"it takes at least two parts to have a bound, not {num_ranges}"
        )
    keys_df = df.select(F.col(key_col).cast("bigint"), _merge_group())
    partial_df = keys_df.groupBy("merge_group").agg(
        F.count(key_col).alias("rows"),
        F.kll_sketch_agg_bigint(key_col, _KLL_SIZE).alias("sketch"),
    )
    merged_df = partial_df.agg(
        F.sum("rows").alias("rows"),
        F.kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"),
    )
    ranks = F.lit([split_no / num_ranges for split_no in range(1, num_ranges)])
    bounds = F.when(
        F.col("rows") > 0, F.kll_sketch_get_quantile_bigint("sketch", ranks)
    )
    bounds_df = merged_df.select(F.posexplode(bounds).alias("position", "upper_id"))
    return bounds_df.select((F.col("position") + 1).alias("split_no"), "upper_id")
