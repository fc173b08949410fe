"""Infer column types from strings, trying ``bigint``, then ``double``, then ``string``.

All values are scanned in a single aggregation. Dates remain strings, and missing values never widen integers to
doubles.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from layerload.functions.conversion import is_number, parse_text
from layerload.functions.values import null_if_missing
from layerload.schema import INTEGER_TYPES, quoted
from layerload.session import materialize

# Common null markers in CSV files without a declared schema.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")

_TYPE_WIDENING_ORDER = ("bigint", "double", "string")
_ALL_NULL_TYPE = "double"


def _narrowest_type_index(
    col: Column, markers: Collection[str], non_finite: bool
) -> Column:
    """Return the ``_TYPE_WIDENING_ORDER`` index of the narrowest type that fits a value, or null if it is missing."""
    type_index = (
        F.when(parse_text(col, "bigint").isNotNull(), 0)
        .when(is_number(col, non_finite), 1)
        .otherwise(2)
    )
    return F.when(col.isNotNull() & ~F.trim(col).isin(*markers), type_index)


def infer_types(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    markers: Collection[str] = MISSING_MARKERS,
) -> DataFrame:
    """Return one row per group and column with its ``inferred_type``, ``present_values`` and ``missing_values``.

    Leading and trailing spaces are ignored, and infinity literals are treated as strings.
    """
    type_indices = [
        _narrowest_type_index(F.col(quoted(name)), markers, non_finite=False).alias(
            f"_{i}"
        )
        for i, name in enumerate(columns)
    ]
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.coalesce(
                F.get(F.lit(list(_TYPE_WIDENING_ORDER)), F.max(f"_{i}")),
                F.lit(_ALL_NULL_TYPE),
            ).alias("inferred_type"),
            F.count(f"_{i}").alias("present_values"),
            (F.count("*") - F.count(f"_{i}")).alias("missing_values"),
        )
        for i, name in enumerate(columns)
    ]
    return (
        df.select(*by, *type_indices)
        .groupBy(*by)
        .agg(F.array(*column_stats).alias("lines"))
        .select(*by, F.inline("lines"))
    )


def widen_type(stored_type: str) -> str:
    """Return the type inferred for values of ``stored_type`` after they are serialized as strings."""
    if stored_type in INTEGER_TYPES:
        return "bigint"
    return (
        "double" if stored_type.startswith(("decimal", "float", "double")) else "string"
    )


def with_inferred_types[Stored](
    df: DataFrame,
    expected_types: Mapping[str, str] | None = None,
    markers: Collection[str] = MISSING_MARKERS,
    write_fn: Callable[[DataFrame], Stored] | None = None,
) -> DataFrame | Stored:
    """Cast string columns to their inferred types, replacing ``markers`` with null.

    The input is evaluated once: it is materialized as Parquet, and the types are observed during that write.

    ``expected_types`` resolves ambiguous cases. A column expected to be ``string`` remains a string even if its
    values look numeric (e.g. the name ``007``), and an all-null column takes its expected type.

    Callers that write the rows anyway can pass the write as ``write_fn``, whose result is then returned. If every
    column also has an expected type, materialization is skipped: the rows are written with the expected types while
    the actual types are observed. On a mismatch, the input is read again and ``write_fn`` is called a second time,
    so it must overwrite its previous output.
    """
    expected_types, observation = expected_types or {}, Observation()
    type_indices = {
        f"_width{i}": _narrowest_type_index(
            F.col(quoted(name)), markers, non_finite=True
        )
        for i, name in enumerate(df.columns)
        if expected_types.get(name) != "string"
    }
    observed_df = df.withColumns(type_indices).observe(
        observation, F.count("*"), *(F.max(c).alias(c) for c in type_indices)
    )
    value_exprs = {
        name: null_if_missing(F.col(quoted(name)), "string", markers)
        for name in df.columns
    }

    def get_inferred_type(name: str) -> str:
        type_index = observation.get.get(f"_width{df.columns.index(name)}")
        return (
            expected_types.get(name, _ALL_NULL_TYPE)
            if type_index is None
            else _TYPE_WIDENING_ORDER[type_index]
        )

    def cast_columns(source_df: DataFrame) -> DataFrame:
        return source_df.select(
            *(
                expr.try_cast(get_inferred_type(name)).alias(name)
                for name, expr in value_exprs.items()
            )
        )

    if write_fn and all(name in expected_types for name in value_exprs):
        expected_casts = (
            parse_text(expr, expected_types[name]).alias(name)
            for name, expr in value_exprs.items()
        )
        write_result = write_fn(observed_df.select(*expected_casts))
        return (
            write_result
            if all(
                get_inferred_type(name) == expected_types[name] for name in value_exprs
            )
            else write_fn(cast_columns(df))
        )
    typed_df = cast_columns(materialize(observed_df.drop(*type_indices)))
    return write_fn(typed_df) if write_fn else typed_df
