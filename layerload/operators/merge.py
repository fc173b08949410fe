"""Merge by key using one join and one projection.

Keys must be unique and non-null on both sides, which guarantees that the join has no skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerload.functions.evaluation import evaluate_once
from layerload.functions.rows import (
    Combine,
    Rank,
    count_differences,
    first_changed_column,
    first_difference,
    keep_stored,
    whole_row,
)
from layerload.functions.times import TimeWindow
from layerload.operators.sizing import fits_broadcast

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
NONE = "none"


def _always(stored: Column) -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class MergeRule:
    """Defines how a merge handles matched and unmatched keys.

    ``combine`` computes the resulting row for a key in the source. ``insert`` enables inserts of source-only keys.
    ``delete`` is a predicate on the stored row of a target-only key; without one, such rows are kept.
    ``reads`` lists the source columns that ``combine`` needs, if they differ from the target's.
    """

    combine: Combine
    insert: bool = True
    delete: Callable[[Column], Column] | None = None
    reads: tuple[str, ...] | None = None


# The warehouse's regular merges update one column of a changed row per run.
SYNC = MergeRule(first_changed_column, delete=_always)
UPSERT = MergeRule(first_changed_column)
UPDATE_ONLY = MergeRule(first_changed_column, insert=False)

# These rules operate on whole rows, so they converge in one run and are idempotent.
SYNC_WHOLE_ROWS = MergeRule(whole_row, delete=_always)
UPSERT_WHOLE_ROWS = MergeRule(whole_row)
DELETE_ONLY = MergeRule(keep_stored, insert=False, delete=_always, reads=())


def window_sync_rule(window: TimeWindow, time_column: str) -> MergeRule:
    """Build a rule that upserts whole rows and deletes target rows in ``window`` that are missing from the source."""
    return MergeRule(
        whole_row, delete=lambda stored: window.contains(stored[time_column])
    )


def value_names(df: DataFrame, key: Sequence[str]) -> list[str]:
    return [name for name in df.columns if name not in key]


def pack_values(
    df: DataFrame, key: Sequence[str], alias: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Select the key columns and pack the values into one struct, which is null when an outer join finds no match."""
    return df.select(
        *key,
        F.struct(*(value_names(df, key) if columns is None else columns)).alias(alias),
    )


def align_by_key(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    how: str = "full",
    source_columns: Sequence[str] | None = None,
    in_buckets: bool = False,
) -> DataFrame:
    """Join the two sides by key: ``old`` holds the target's values and ``new`` the source's, or null if absent.

    Spark cannot broadcast in a full outer join. To avoid shuffling a large target for a small source, that case
    is rewritten as a left join unioned with the unmatched source rows. A bucketed target (``in_buckets``)
    is not shuffled anyway.
    """
    key = list(key)
    old = pack_values(target, key, "old")
    new = pack_values(
        source,
        key,
        "new",
        value_names(target, key) if source_columns is None else source_columns,
    )
    if (
        how == "full"
        and not in_buckets
        and not fits_broadcast(old)
        and fits_broadcast(new)
    ):
        unmatched = new.join(old.join(new, key, "left_semi"), key, "left_anti")
        return old.join(new, key, "left").unionByName(
            unmatched, allowMissingColumns=True
        )
    return old.join(new, key, how)


def resolve_merge_actions(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    rule: MergeRule,
    changes_only: bool = False,
    in_buckets: bool = False,
) -> DataFrame:
    """Return ``old``, ``new``, the merged ``result`` (null if deleted) and the ``action`` for each key.

    With ``changes_only``, unchanged keys are omitted, which allows a more selective join type.
    """
    keeps_target = rule.delete is not None or not changes_only
    how = (
        ("full" if keeps_target else "right")
        if rule.insert
        else ("left" if keeps_target else "inner")
    )
    old = F.col("old")
    new = F.col("new")
    result = F.col("result")
    target_only_row = (
        F.when(rule.delete(old), None).otherwise(old) if rule.delete else old
    )
    merged_row = F.when(new.isNull(), target_only_row).otherwise(
        rule.combine(old, new, value_names(target, key))
    )
    action = (
        F.when(old.isNull(), INSERT)
        .when(result.isNull(), DELETE)
        .when(result == old, NONE)
        .otherwise(UPDATE)
    )
    aligned = align_by_key(target, source, key, how, rule.reads, in_buckets)
    if changes_only:
        return (
            aligned.withColumn("result", evaluate_once(merged_row))
            .withColumn("action", action)
            .filter(F.col("action") != NONE)
        )
    return aligned.withColumn("result", merged_row).withColumn("action", action)


def merge(
    target: DataFrame, source: DataFrame, key: Sequence[str], rule: MergeRule
) -> DataFrame:
    """Return the target after one merge. Columns are matched by name and compared in the target's order."""
    merged = resolve_merge_actions(target, source, key, rule).filter(
        F.col("action") != DELETE
    )
    return merged.select(*key, "result.*").select(*target.columns)


def plan_sync(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Dry-run ``SYNC``: return each key's action, the column it would update and how many would still differ."""
    old = F.col("old")
    new = F.col("new")
    value_columns = value_names(target, key)
    is_update = F.col("action") == UPDATE
    return resolve_merge_actions(target, source, key, SYNC_WHOLE_ROWS).select(
        *key,
        "action",
        F.when(is_update, first_difference(old, new, value_columns)).alias(
            "updated_column"
        ),
        F.when(is_update, count_differences(old, new, value_columns) - 1)
        .otherwise(0)
        .alias("columns_left"),
    )


def get_latest_per_key(df: DataFrame, key: Sequence[str], rank: Rank) -> DataFrame:
    """Return the highest-ranked row for each key. Rows with the same key and rank must be exact duplicates.

    Partial aggregation runs before the shuffle, so hot keys cause no skew. With a numeric rank, aggregating each
    column separately avoids a sort.
    """
    value_columns = value_names(df, key)
    ranked = df.withColumn("_rank", rank(F.struct(*value_columns)))
    return (
        ranked.groupBy(*key)
        .agg(*(F.max_by(name, "_rank").alias(name) for name in value_columns))
        .select(*df.columns)
    )
