"""Detect duplicate rows with different ids, which a primary key constraint cannot catch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerload.operators.joins import lookup_join
from layerload.operators.sizing import materialize_for_stats


def find_duplicate_groups(
    df: DataFrame, match_cols: Sequence[str], id_col: str
) -> DataFrame:
    """Return rows that are duplicated on ``match_cols``, with their group's ``first_id`` and ``group_size``.

    Group counts are aggregated and joined back because a window would send a very large group to a single task.
    """
    groups_df = df.groupBy(*match_cols).agg(
        F.min(id_col).alias("first_id"), F.count("*").alias("group_size")
    )
    return lookup_join(
        df, materialize_for_stats(groups_df.filter(F.col("group_size") > 1)), match_cols
    )


def find_duplicate_names(
    df: DataFrame, id_col: str, name_cols: Sequence[str]
) -> DataFrame:
    """Find duplicates on ``name_cols``, ignoring case and surrounding spaces. Rows with no name are excluded."""
    normalized_df = df.select(
        id_col, *(F.lower(F.trim(name)).alias(name) for name in name_cols)
    )
    non_empty_df = normalized_df.filter(F.concat_ws("", *name_cols) != "")
    return find_duplicate_groups(non_empty_df, name_cols, id_col).select(
        id_col, "first_id", "group_size"
    )


def find_redundant_rows(df: DataFrame, id_col: str) -> DataFrame:
    """Return rows that match a row with a lower id on all other columns. Removing them deduplicates the table."""
    match_cols = [name for name in df.columns if name != id_col]
    return find_duplicate_groups(df, match_cols, id_col).filter(
        F.col(id_col) != F.col("first_id")
    )
