"""Merge a source into a warehouse table, committing all inserts, updates and deletes atomically."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from layerload.functions.rows import changed_columns, differing_columns
from layerload.operators.constraints import validate_primary_key
from layerload.operators.history import (
    MONTH_COLUMN,
    month_partition_value,
    find_candidate_matches,
    exclude_keys,
)
from layerload.operators.merge import (
    DELETE,
    INSERT,
    UPDATE,
    MergeRule,
    pack_values,
    resolve_merge_actions,
)
from layerload.operators.sizing import fits_broadcast
from layerload.plans.table_writes import (
    repartition_for_table,
    select_declared_columns,
    null_count_exprs,
    recreate_table,
    raise_on_violations,
    write_segments,
)
from layerload.schema import ColumnSpec, TableSpec
from layerload.session import materialize, temporary_folder
from layerload.sources.warehouse import Segment, Warehouse

# A month partition that receives new rows is compacted once it spans this many folders.
_MAX_FOLDERS_PER_MONTH = 16

_AUDIT_COLUMNS = (
    ColumnSpec("action", "string"),
    ColumnSpec("changed_columns", "array<string>"),
)


@dataclass(frozen=True)
class MergeResult:
    """Counts of the keys inserted, updated and deleted by a merge."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0

    @property
    def counts(self) -> dict[str, int]:
        return asdict(self)


def action_count_exprs() -> dict[str, Column]:
    actions = {"inserted": INSERT, "updated": UPDATE, "deleted": DELETE}
    return {
        name: F.count_if(F.col("action") == action) for name, action in actions.items()
    }


def merge_into(
    warehouse: Warehouse,
    table: str,
    source: DataFrame,
    rule: MergeRule,
    check_source: bool = True,
    audit: bool = False,
    change_log: str | None = None,
) -> MergeResult:
    """Merge ``source`` into a table on the table's primary key.

    A source with null or duplicate keys is rejected before anything is written; disable ``check_source`` only if
    the keys are known to be valid. With ``audit``, the whole table is rewritten with ``action`` and
    ``changed_columns`` columns, which ``read_with_audit_columns`` exposes. A month-partitioned table can instead
    write only its changed rows, with those two columns, to the ``change_log`` table.
    """
    spec = warehouse.spec(table)
    segments = warehouse.segments(table)
    if not spec.key:
        raise ValueError(f"{table} has no key to merge by")
    if change_log and (audit or not spec.monthly_by):
        raise ValueError(
            "a change log is for a table stored by month, and takes the place of an audit"
        )
    if rule.reads is None:
        source = select_declared_columns(source, spec)
    if check_source:
        validate_primary_key(source, spec.key, f"the source for {table}")
    if not change_log:
        if audit or not segments or not spec.monthly_by:
            return _rewrite_table(
                warehouse, table, source, rule, audit, arranged=_all_bucketed(segments)
            )
        # Adopted files must be rewritten into month partitions anyway, so merge a small source in the same pass.
        if not any(segment.month for segment in segments) and fits_broadcast(source):
            return _rewrite_table(
                warehouse, table, source, rule, audit, arranged=not spec.buckets
            )
    with temporary_folder(warehouse.spark) as scratch_dir, warehouse.atomically():
        return _rewrite_changed_months(
            warehouse, table, source, rule, change_log, scratch_dir
        )


def merge_tables(
    warehouse: Warehouse,
    table: str,
    source_table: str,
    rule: MergeRule,
    change_log: str | None = None,
) -> MergeResult:
    """Merge one warehouse table into another. Keys written by the warehouse itself are not revalidated."""
    segments = warehouse.segments(source_table)
    if not segments and rule.delete is None and not change_log:
        return MergeResult()
    is_managed = all(
        segment.folder.startswith(f"{warehouse.root}/") for segment in segments
    )
    keys_trusted = (
        is_managed and warehouse.spec(source_table).key == warehouse.spec(table).key
    )
    return merge_into(
        warehouse,
        table,
        warehouse.read(source_table),
        rule,
        not keys_trusted,
        change_log=change_log,
    )


def read_with_audit_columns(warehouse: Warehouse, table: str) -> DataFrame:
    """Read a table with the ``action`` and ``changed_columns`` columns written by an audited merge."""
    return warehouse.read_segments(
        warehouse.segments(table), warehouse.spec(table).with_columns(*_AUDIT_COLUMNS)
    )


def _all_bucketed(segments: Sequence[Segment]) -> bool:
    return bool(segments) and all(segment.bucketed for segment in segments)


def _rewrite_table(
    warehouse: Warehouse,
    table: str,
    source: DataFrame,
    rule: MergeRule,
    audit: bool,
    arranged: bool,
) -> MergeResult:
    """Merge by rewriting the whole table with a single join and a single write."""
    spec = warehouse.spec(table)
    is_bucketed = _all_bucketed(warehouse.segments(table))
    actions_df = resolve_merge_actions(
        warehouse.read(table), source, spec.key, rule, in_buckets=is_bucketed
    )
    audit_exprs = []
    if audit:
        column_diff = differing_columns(F.col("old"), F.col("result"), spec.value_names)
        audit_exprs = [
            F.when(F.col("action") == UPDATE, column_diff).alias("changed_columns")
        ]
    not_deleted = F.col("action") != DELETE
    null_checks = null_count_exprs(spec, where=not_deleted)
    segments, stats = write_segments(
        actions_df.select(*spec.key, "result.*", "action", *audit_exprs),
        warehouse.new_folder(table),
        spec,
        action_count_exprs() | null_checks | {"rows": F.count_if(not_deleted)},
        keep=not_deleted,
        extra=[column.name for column in _AUDIT_COLUMNS if audit],
        arranged=arranged,
    )
    raise_on_violations(table, {name: stats[name] for name in null_checks})
    warehouse.publish(table, segments if stats["rows"] else [])
    return MergeResult(stats["inserted"], stats["updated"], stats["deleted"])


def _get_merge_candidates(
    warehouse: Warehouse,
    table: str,
    source: DataFrame,
    rule: MergeRule,
    scratch_dir: str,
) -> DataFrame:
    """Return the target rows needed for the merge join: those that may be matched or deleted."""
    spec = warehouse.spec(table)
    target_df = warehouse.read(table)
    if _all_bucketed(warehouse.segments(table)):
        return target_df
    if rule.delete is None:
        return find_candidate_matches(target_df, source, spec, scratch_dir)
    is_deletable = rule.delete(F.struct(*spec.value_names))
    remaining_df = target_df.filter(~is_deletable.eqNullSafe(True))
    return target_df.filter(is_deletable).unionByName(
        find_candidate_matches(remaining_df, source, spec, scratch_dir)
    )


def _rewrite_changed_months(
    warehouse: Warehouse,
    table: str,
    source: DataFrame,
    rule: MergeRule,
    change_log: str | None,
    scratch_dir: str,
) -> MergeResult:
    """Find the changed rows, then rewrite only the month partitions holding their old versions, plus any adopted files.

    A partition that only receives new rows gets an additional folder. Keys are matched across all partitions,
    because a date correction can move a row out of any of them.
    """
    spec = warehouse.spec(table)
    segments = warehouse.segments(table)
    old_row = F.col("old")
    new_row = F.col("result")
    observation = Observation()
    old_month = month_partition_value(old_row[spec.monthly_by])
    new_month = month_partition_value(new_row[spec.monthly_by])
    metrics = action_count_exprs() | {
        "losing": F.collect_set(old_month),
        "gaining": F.collect_set(new_month),
    }
    candidates_df = _get_merge_candidates(
        warehouse, table, source, rule, f"{scratch_dir}/matches"
    )
    actions_df = resolve_merge_actions(
        candidates_df, source, spec.key, rule, changes_only=True
    )
    observed_df = actions_df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    ).select(
        *spec.key,
        F.coalesce(new_row, old_row).alias("last"),
        "action",
        changed_columns(old_row, new_row, spec.value_names).alias("changed_columns"),
        old_month.alias(MONTH_COLUMN),
    )
    changes_df = materialize(observed_df, f"{scratch_dir}/changes")
    stats = observation.get
    result = MergeResult(stats["inserted"], stats["updated"], stats["deleted"])
    if change_log:
        recreate_table(
            warehouse,
            change_log,
            changes_df.select(*spec.key, "last.*", "action", "changed_columns"),
        )
    if result == MergeResult():
        return result

    folder_counts = Counter(segment.month for segment in segments)
    months_to_rewrite = {
        None,
        *stats["losing"],
        *(
            month
            for month in stats["gaining"]
            if folder_counts[month] >= _MAX_FOLDERS_PER_MONTH
        ),
    }
    replaced_segments = [
        segment for segment in segments if segment.month in months_to_rewrite
    ]
    merged_df = _apply_row_changes(
        warehouse.read_segments(replaced_segments, spec), changes_df, spec, result
    )
    prepartitioned = _all_bucketed(replaced_segments) or not spec.buckets
    new_segments, null_counts = write_segments(
        merged_df,
        warehouse.new_folder(table),
        spec,
        null_count_exprs(spec),
        arranged=prepartitioned,
    )
    raise_on_violations(table, null_counts)
    warehouse.publish(
        table,
        [segment for segment in segments if segment.month not in months_to_rewrite]
        + new_segments,
    )
    return result


def _apply_row_changes(
    rows: DataFrame, changes_df: DataFrame, spec: TableSpec, result: MergeResult
) -> DataFrame:
    action, key_cols = F.col("action"), list(spec.key)
    if spec.buckets:
        # A single join keeps each bucket in one task, producing one file per bucket per month.
        joined_df = (
            pack_values(rows, key_cols, "old")
            .join(changes_df, key_cols, "full")
            .filter(~action.eqNullSafe(DELETE))
        )
        return joined_df.select(
            *key_cols, F.coalesce("last", "old").alias("row")
        ).select(*key_cols, "row.*")
    unshuffled_df, shuffled_df = exclude_keys(
        rows, changes_df.filter(action != INSERT), result.updated + result.deleted, spec
    )
    upserts_df = changes_df.filter(action != DELETE).select(*key_cols, "last.*")
    return unshuffled_df.unionByName(
        repartition_for_table(shuffled_df.unionByName(upserts_df), spec)
    )
