"""List a warehouse's tables with their schemas and row counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerload.session import create_small_df
from layerload.sources.warehouse import Warehouse

_INVENTORY_SCHEMA = (
    "layer string, table_name string, column_name string, column_no int, declared_type string, "
    "required boolean, is_key boolean, row_count bigint"
)


def count_table_rows(warehouse: Warehouse, tables: Sequence[str]) -> dict[str, int]:
    """Count the rows of each table in a single query that reads only Parquet footers."""
    counts = dict.fromkeys(tables, 0)
    populated_tables = [table for table in tables if warehouse.segments(table)]
    if populated_tables:
        count_dfs = (
            warehouse.read(table).agg(F.lit(table), F.count("*"))
            for table in populated_tables
        )
        counts.update(map(tuple, reduce(DataFrame.union, count_dfs).collect()))
    return counts


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of every table, with the stored column definition and the table's row count."""
    rows = []
    for table, row_count in count_table_rows(warehouse, warehouse.tables).items():
        layer, _, table_name = table.partition(".")
        spec = warehouse.spec(table)
        rows += [
            {
                "layer": layer,
                "table_name": table_name,
                "column_name": column.name,
                "column_no": column_no,
                "declared_type": column.declared_type,
                "required": column.required,
                "is_key": column.name in spec.key,
                "row_count": row_count,
            }
            for column_no, column in enumerate(spec.columns, start=1)
        ]
    return create_small_df(warehouse.spark, rows, _INVENTORY_SCHEMA)
