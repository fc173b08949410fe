"""Distributed validation of table constraints: types, lengths, required columns and primary keys."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from layerload.errors import ConstraintError
from layerload.functions.conversion import MISSING, get_cast_error, cast_to_spec
from layerload.schema import TableSpec, quoted

FAULTS_COLUMN = "faults"


def conform(
    df: DataFrame,
    spec: TableSpec,
    passthrough_cols: Sequence[str] = (),
    is_prevalidated: Column | None = None,
) -> DataFrame:
    """Cast columns, matched by name, to the types declared in ``spec``.

    Returns ``passthrough_cols``, the cast columns (null for invalid values) and ``faults``, a struct holding each
    column's error code or null. ``is_prevalidated`` marks rows whose syntax has already been validated.
    """
    dtypes = dict(df.dtypes)
    source_cols = {column.name: F.col(quoted(column.name)) for column in spec.columns}
    temp_names = {
        column.name: f"_converted_{index}" for index, column in enumerate(spec.columns)
    }
    cast_exprs = [
        cast_to_spec(source_cols[c.name], dtypes[c.name], c, is_prevalidated).alias(
            temp_names[c.name]
        )
        for c in spec.columns
    ]
    error_exprs = [
        get_cast_error(
            source_cols[c.name], F.col(temp_names[c.name]), dtypes[c.name], c
        ).alias(c.name)
        for c in spec.columns
    ]
    typed_cols = [
        F.col(temp_name).alias(name) for name, temp_name in temp_names.items()
    ]
    return df.select("*", *cast_exprs).select(
        *passthrough_cols, *typed_cols, F.struct(*error_exprs).alias(FAULTS_COLUMN)
    )


def conform_or_fail(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Like ``conform``, but any job that reads the result fails on the first row that violates ``spec``."""
    reason = format_faults(spec)
    conformed_df = conform(df, spec).withColumn("reason", reason)
    valid_row = F.when(
        F.col("reason") == "", F.array(F.struct(*map(quoted, spec.names)))
    )
    return conformed_df.select(
        F.inline(
            valid_row.otherwise(
                F.raise_error(F.concat(F.lit("invalid row: "), "reason"))
            )
        )
    )


def format_faults(spec: TableSpec) -> Column:
    """Format ``faults`` from ``conform`` as a string like ``amount:out_of_range;staff_id:missing``; empty if none."""
    faults = F.col(FAULTS_COLUMN)
    return F.concat_ws(
        ";", *(F.concat(F.lit(f"{name}:"), faults[name]) for name in spec.names)
    )


def count_key_violations(df: DataFrame, key_cols: Sequence[str]) -> dict[str, int]:
    """Count rows with a null key and keys that are duplicated. Return an empty dict if there are no violations.

    Only the key columns are read, and counts are partially aggregated in each task before the shuffle.
    """
    has_null_key = reduce(operator.or_, (F.col(name).isNull() for name in key_cols))
    row_count = F.col("copies")
    label = ", ".join(key_cols)
    observation = Observation()
    key_counts_df = df.groupBy(*key_cols).agg(F.count("*").alias("copies"))
    key_counts_df.filter(has_null_key | (row_count > 1)).observe(
        observation,
        F.sum(F.when(has_null_key, row_count)).alias(f"{label}: {MISSING}"),
        F.count_if(~has_null_key & (row_count > 1)).alias(f"{label}: repeated"),
    ).write.format("noop").mode("append").save()
    return {rule: count for rule, count in observation.get.items() if count}


def validate_primary_key(
    df: DataFrame, key_cols: Sequence[str], dataset_name: str
) -> None:
    """Raise ``ConstraintError`` unless every row has a unique, non-null key."""
    violations = count_key_violations(df, key_cols)
    if violations:
        raise ConstraintError(dataset_name, violations)


def count_nulls(
    df: DataFrame, columns: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Return one row per column with its null count. ``weight`` is the number of rows each input row represents."""
    weight = F.lit(1) if weight is None else weight

    def weighted_count(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, weight)), F.lit(0))

    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            weighted_count(F.col(name).isNull()).alias("null_rows"),
            weighted_count(F.lit(True)).alias("total_rows"),
        )
        for name in columns
    ]
    report_df = df.agg(F.array(*column_stats).alias("lines")).select(F.inline("lines"))
    return report_df.withColumn("passed", F.col("null_rows") == 0)
