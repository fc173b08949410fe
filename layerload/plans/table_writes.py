"""Validated table writes: replace, load, append and truncate.

Rows are first written to a new folder. Row counts and column constraint metrics are collected during that write, and
the primary key is validated on the written files. The table is updated only if every check passes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from layerload.errors import ConstraintError, LayerloadError
from layerload.functions.conversion import MISSING
from layerload.functions.times import month_of
from layerload.operators.constraints import FAULTS_COLUMN, conform, validate_primary_key
from layerload.operators.history import month_partition_value
from layerload.schema import TableSpec, quoted
from layerload.sources import files
from layerload.sources.buckets import write_buckets
from layerload.sources.warehouse import MONTH_COLUMN, Segment, Warehouse


@dataclass(frozen=True)
class WriteResult:
    """The segments created by a write and their total row count."""

    segments: list[Segment]
    rows: int


def repartition_for_table(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Repartition rows to match the table's layout, so the file count does not grow with the task count."""
    if spec.buckets:
        return rows.repartition(spec.buckets, *spec.key)
    if not spec.monthly_by:
        return rows
    with_month_df = rows.withColumn(MONTH_COLUMN, month_of(F.col(spec.monthly_by)))
    return with_month_df.hint("rebalance", MONTH_COLUMN).drop(MONTH_COLUMN)


def write_segments(
    rows: DataFrame,
    folder: str,
    spec: TableSpec,
    metrics: Mapping[str, Column],
    keep: Column | None = None,
    extra: Sequence[str] = (),
    arranged: bool = False,
) -> tuple[list[Segment], dict]:
    """Write the declared and ``extra`` columns of the rows matching the ``keep`` filter, using the table's layout.

    Set ``arranged`` to skip repartitioning. ``metrics`` are aggregated over all of ``rows``, before filtering.
    They are collected in the final stage, where retried tasks are counted only once.
    """
    observation = Observation()
    rows = rows if arranged else repartition_for_table(rows, spec)
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    output_df = (observed_df if keep is None else observed_df.filter(keep)).select(
        *map(quoted, spec.names), *extra
    )
    return write_prepartitioned(output_df, folder, spec), observation.get


def write_prepartitioned(
    rows: DataFrame, folder: str, spec: TableSpec
) -> list[Segment]:
    """Write rows to a table's month partitions and buckets without validating or repartitioning them."""
    spark = rows.sparkSession
    is_bucketed = bool(spec.buckets)
    writer = rows.write
    if spec.monthly_by:
        writer = rows.withColumn(
            MONTH_COLUMN, month_of(F.col(spec.monthly_by))
        ).write.partitionBy(MONTH_COLUMN)
    if is_bucketed:
        write_buckets(spark, writer, folder, spec)
    else:
        writer.parquet(folder)
    month_paths = (
        files.list_partition_folders(spark, folder, MONTH_COLUMN)
        if spec.monthly_by
        else {None: folder}
    )
    return [Segment(path, month, is_bucketed) for month, path in month_paths.items()]


def null_count_exprs(spec: TableSpec, where: Column | bool = True) -> dict[str, Column]:
    """Return a null-count aggregate for each required column, keyed by its ``ConstraintError`` label."""
    return {
        f"{name}: {MISSING}": F.count_if(F.isnull(quoted(name)) & where)
        for name in spec.required
    }


def raise_on_violations(table: str, counts: Mapping[str, int]) -> None:
    violations = {rule: count for rule, count in counts.items() if count}
    if violations:
        raise ConstraintError(table, violations)


def select_declared_columns(frame: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the columns declared in ``spec`` by name. Their types must already match the spec."""
    actual_types = dict(frame.dtypes)
    mismatches = {
        name: actual_types.get(name)
        for name, dtype in spec.types.items()
        if actual_types.get(name) != dtype
    }
    if mismatches:
        raise ValueError(
            f"columns are absent or not of their declared type: {mismatches}; expected {spec.ddl}"
        )
    return frame.select(*map(quoted, spec.names))


def _needs_conversion(frame: DataFrame, spec: TableSpec) -> bool:
    actual_types = dict(frame.dtypes)
    return any(
        actual_types.get(column.name) != column.declared_type for column in spec.columns
    )


def _validate_and_write(
    warehouse: Warehouse, table: str, frame: DataFrame, convert: bool, check_key: bool
) -> WriteResult:
    spec = warehouse.spec(table)
    folder = warehouse.new_folder(table)
    metrics = {"rows": F.count("*")}
    if convert and _needs_conversion(frame, spec):
        for name in spec.names:
            violation = F.col(FAULTS_COLUMN)[name]
            metrics |= {
                f"{name} faults": F.count(violation),
                f"{name} fault": F.min(violation),
            }
        segments, stats = write_segments(conform(frame, spec), folder, spec, metrics)
        raise_on_violations(
            table,
            {f"{n}: {stats[f'{n} fault']}": stats[f"{n} faults"] for n in spec.names},
        )
    else:
        null_checks = null_count_exprs(spec)
        segments, stats = write_segments(
            select_declared_columns(frame, spec), folder, spec, metrics | null_checks
        )
        raise_on_violations(table, {rule: stats[rule] for rule in null_checks})
    if not stats["rows"]:
        return WriteResult([], 0)
    if check_key and spec.key:
        validate_primary_key(warehouse.read_segments(segments, spec), spec.key, table)
    return WriteResult(segments, stats["rows"])


def replace_table(
    warehouse: Warehouse, table: str, frame: DataFrame, check_key: bool = True
) -> WriteResult:
    """Overwrite a table with rows that already have the declared types, enforcing not-null and primary key constraints.

    Disable ``check_key`` only when the keys are unique by construction.
    """
    result = _validate_and_write(
        warehouse, table, frame, convert=False, check_key=check_key
    )
    warehouse.publish(table, result.segments)
    return result


def load_table(warehouse: Warehouse, table: str, frame: DataFrame) -> WriteResult:
    """Overwrite a table with external data, such as CSV fields, also enforcing column types and lengths."""
    result = _validate_and_write(warehouse, table, frame, convert=True, check_key=True)
    warehouse.publish(table, result.segments)
    return result


def refresh_table(warehouse: Warehouse, table: str, source_table: str) -> WriteResult:
    """Fully refresh a table from another, such as a dimension from its landing table. No history is kept."""
    return replace_table(warehouse, table, warehouse.read(source_table))


def recreate_table(warehouse: Warehouse, table: str, frame: DataFrame) -> WriteResult:
    """Create or replace a table with a DataFrame's schema and rows, discarding any previous table spec."""
    with warehouse.atomically():
        warehouse.publish(table, [], TableSpec.of(frame.schema))
        return replace_table(warehouse, table, frame)


def _count_existing_keys(
    warehouse: Warehouse, table: str, segments: Sequence[Segment]
) -> int:
    """Count the keys in the unpublished ``segments`` that already exist in the table."""
    spec = warehouse.spec(table)
    if not (spec.key and segments and warehouse.segments(table)):
        return 0
    return (
        warehouse.read(table)
        .join(warehouse.read_segments(segments, spec), list(spec.key), "left_semi")
        .count()
    )


def append_rows(warehouse: Warehouse, table: str, frame: DataFrame) -> WriteResult:
    """Append rows, matching columns by name, without rewriting existing data. Fails if any key already exists."""
    result = _validate_and_write(warehouse, table, frame, convert=True, check_key=True)
    raise_on_violations(
        table,
        {
            "key: already stored": _count_existing_keys(
                warehouse, table, result.segments
            )
        },
    )
    warehouse.publish(table, warehouse.segments(table) + result.segments)
    return result


def _append_new_keys(
    warehouse: Warehouse, table: str, frame: DataFrame, check_key: bool = True
) -> WriteResult:
    result = _validate_and_write(
        warehouse, table, frame, convert=True, check_key=check_key
    )
    warehouse.publish(table, warehouse.segments(table) + result.segments)
    return result


def insert_new_rows(warehouse: Warehouse, table: str, source: DataFrame) -> WriteResult:
    """Insert the source rows whose key is not in the table. Only the target's key columns are read."""
    key_cols = list(warehouse.spec(table).key)
    return _append_new_keys(
        warehouse, table, source.join(warehouse.read(table), key_cols, "left_anti")
    )


def append_unseen(warehouse: Warehouse, table: str, rows: DataFrame) -> WriteResult:
    """Deduplicate rows and append those not already in a month-partitioned table.

    Rows with the same key are assumed to be exact duplicates and therefore share a partition, so only the months
    present in ``rows`` are scanned for existing keys.
    """
    spec = warehouse.spec(table)
    new_df = rows.select(*spec.names).distinct()
    if warehouse.segments(table):
        months = (
            rows.select(month_partition_value(F.col(spec.monthly_by)))
            .distinct()
            .collect()
        )
        existing_df = warehouse.read(table, {month for (month,) in months})
        new_df = new_df.join(existing_df, list(spec.key), "left_anti")
    return _append_new_keys(warehouse, table, new_df, check_key=False)


def append_above_last_key(
    warehouse: Warehouse, table: str, source: DataFrame
) -> WriteResult:
    """Append the source rows whose key exceeds the table's maximum, using a pushed-down filter instead of a join."""
    (key_col,) = warehouse.spec(table).key
    max_key = warehouse.read(table).agg(F.max(key_col)).collect()[0][0]
    return _append_new_keys(
        warehouse,
        table,
        source if max_key is None else source.filter(F.col(key_col) > max_key),
    )


def truncate_table(warehouse: Warehouse, table: str) -> None:
    """Remove all rows, keeping the table spec, and verify that the table is empty."""
    warehouse.publish(table, [])
    remaining = warehouse.read(table).count()
    if remaining:
        raise LayerloadError(f"{table} still has {remaining} rows after being emptied")


def compact_table(warehouse: Warehouse, table: str) -> WriteResult:
    """Compact a table's small files into larger ones sorted by month and key.

    Sorting makes Parquet statistics selective, so later merges can skip most of the table.
    """
    spec = warehouse.spec(table)
    df = warehouse.read(table)
    sort_cols = [
        *([month_of(F.col(spec.monthly_by))] if spec.monthly_by else []),
        *spec.key,
    ]
    if not spec.key:
        df = df.hint("rebalance")
    elif not spec.buckets:
        df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    null_checks = null_count_exprs(spec)
    folder = warehouse.new_folder(table)
    segments, stats = write_segments(
        df,
        folder,
        spec,
        {"rows": F.count("*")} | null_checks,
        arranged=not spec.buckets,
    )
    raise_on_violations(table, {rule: stats[rule] for rule in null_checks})
    warehouse.publish(table, segments if stats["rows"] else [])
    return WriteResult(warehouse.segments(table), stats["rows"])
