"""Column profiling for tables without a declared schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerload.schema import quoted


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    row_count = F.count("*")
    column_stats = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            row_count.alias("total_rows"),
            (row_count - F.count(quoted(name))).alias("null_rows"),
            F.count_distinct(quoted(name)).alias("distinct_values"),
            (
                F.max(F.length(quoted(name)))
                if dtype == "string"
                else F.lit(None).cast("int")
            ).alias("max_length"),
        )
        for name, dtype in df.dtypes
    ]
    return df.agg(F.array(*column_stats).alias("lines")).select(F.inline("lines"))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts and max string length per column. Each table is scanned once."""
    return reduce(
        DataFrame.union, (_profile_table(name, df) for name, df in tables.items())
    )
