"""Reconcile a stored table with its source: find the differences and the merges needed to resolve them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerload.functions.rows import changed_columns, count_differences
from layerload.functions.times import month_of
from layerload.functions.values import exact_sum
from layerload.operators.merge import align_by_key, value_names


def diff_by_key(
    source: DataFrame, stage: DataFrame, key: Sequence[str], amount_column: str
) -> DataFrame:
    """Return one row per mismatched key, with its ``status``, ``changed_columns`` and ``amount_gap``.

    The gap is the source amount minus the stage amount, so the gaps sum to the difference between the totals.
    """
    old, new = F.col("old"), F.col("new")
    status = (
        F.when(old.isNull(), "missing_in_stage")
        .when(new.isNull(), "deleted_at_source")
        .otherwise("changed")
    )
    changed = changed_columns(old, new, value_names(stage, key))
    zero = F.lit(0).cast(stage.schema[amount_column].dataType)
    amount_gap = F.coalesce(new[amount_column], zero) - F.coalesce(
        old[amount_column], zero
    )
    mismatches = align_by_key(stage, source, key).filter(~old.eqNullSafe(new))
    return mismatches.select(
        *key,
        status.alias("status"),
        changed.alias("changed_columns"),
        amount_gap.alias("amount_gap"),
    )


def compute_daily_control_totals(
    source: DataFrame,
    stage: DataFrame,
    time_column: str,
    amount_column: str,
    day_column: str = "day",
) -> DataFrame:
    """Compute row counts and exact sums of both sides per calendar day, and whether they are ``balanced``.

    The sides are unioned and aggregated instead of joined, so only each task's daily subtotals are shuffled.
    """

    def tag_side(df: DataFrame, is_source: bool) -> DataFrame:
        return df.select(
            F.col(time_column).cast("date").alias(day_column),
            amount_column,
            F.lit(is_source).alias("is_source"),
        )

    def sum_amount_if(condition: Column) -> Column:
        return exact_sum(F.when(condition, F.col(amount_column)))

    is_source = F.col("is_source")
    by_day = tag_side(source, True).union(tag_side(stage, False)).groupBy(day_column)
    totals = by_day.agg(
        F.count_if(is_source).alias("source_rows"),
        F.count_if(~is_source).alias("stage_rows"),
        sum_amount_if(is_source).alias("source_amount"),
        sum_amount_if(~is_source).alias("stage_amount"),
    )
    is_balanced = (F.col("source_rows") == F.col("stage_rows")) & (
        F.col("source_amount") == F.col("stage_amount")
    )
    return totals.withColumn("balanced", is_balanced)


def find_outdated_months(
    source: DataFrame, stage: DataFrame, key: Sequence[str], time_column: str
) -> DataFrame:
    """Return the source months with rows that are missing or different in the stage, and how many merges each needs.

    One regular merge inserts a missing row or updates one column of a changed row.
    """
    old, new = F.col("old"), F.col("new")
    merges_needed = F.when(old.isNull(), 1).otherwise(
        count_differences(old, new, value_names(stage, key))
    )
    by_month = align_by_key(stage, source, key, "right").groupBy(
        month_of(new[time_column]).alias("month_start")
    )
    return by_month.agg(
        F.count("*").alias("source_rows"),
        F.count_if(old.isNull()).alias("missing_rows"),
        F.count_if(old != new).alias("changed_rows"),
        F.max(merges_needed).alias("merges_needed"),
    ).filter(F.col("merges_needed") > 0)
