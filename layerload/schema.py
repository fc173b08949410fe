"""Table schemas and constraints: column types, nullability, string lengths and primary keys.

Parquet enforces none of these, so loads validate their data against a ``TableSpec``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql.types import StructType

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

_VARCHAR_PATTERN = re.compile(r"varchar\((\d+)\)")

# Fits a 38-digit decimal with its sign, decimal point and delimiter. All other numeric and time values are shorter.
_MAX_NUMBER_LENGTH = 42


def quoted(name: str) -> str:
    """Quote a column name so that dots and spaces in it are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_string(text: str) -> str:
    """Quote text, such as a path, as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition. ``declared_type`` is a lowercase Spark SQL type or ``varchar(n)``."""

    name: str
    declared_type: str
    required: bool = False

    @property
    def max_length(self) -> int | None:
        match = _VARCHAR_PATTERN.fullmatch(self.declared_type)
        return int(match.group(1)) if match else None

    @property
    def stored_type(self) -> str:
        return self.declared_type if self.max_length is None else "string"

    @property
    def is_text(self) -> bool:
        return self.stored_type == "string"


@dataclass(frozen=True)
class TableSpec:
    """A table definition: ordered columns and an optional primary key.

    Large tables should be partitioned, bucketed or both. ``monthly_by`` names a required date or timestamp column
    used to partition by calendar month, so a merge rewrites only the affected partitions. ``buckets`` hashes each
    partition by key into that many files, so a merge does not shuffle the table.
    """

    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ()
    monthly_by: str | None = None
    buckets: int | None = None

    def __post_init__(self):
        if len(set(self.names)) != len(self.columns):
            raise ValueError(f"column names must be unique: {self.names}")
        for name in filter(None, (*self.key, self.monthly_by)):
            if name not in self.required:
                raise ValueError(f"{name} must be a required column of the table")
        if self.buckets and not self.key:
            raise ValueError("a table in buckets needs a key")

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def value_names(self) -> list[str]:
        """The non-key column names, in schema order."""
        return [name for name in self.names if name not in self.key]

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.columns if column.required]

    @property
    def integer_key(self) -> str | None:
        """The first key column if it is an integer (and so usable for range partitioning), otherwise None."""
        return (
            self.key[0]
            if self.key and self.types[self.key[0]] in INTEGER_TYPES
            else None
        )

    @property
    def has_text(self) -> bool:
        return any(column.is_text for column in self.columns)

    @property
    def most_lines(self) -> int | None:
        """The maximum number of lines in a valid CSV record, or None if any string column is unbounded."""
        lengths = [column.max_length for column in self.columns if column.is_text]
        return None if None in lengths else 1 + sum(lengths)

    @property
    def record_bytes(self) -> int:
        """The maximum size of a CSV record in bytes. Every string column must have a declared length."""
        if self.most_lines is None:
            raise ValueError("a record with text of any length has no largest size")
        return sum(
            3 + 4 * column.max_length if column.is_text else _MAX_NUMBER_LENGTH
            for column in self.columns
        )

    @property
    def types(self) -> dict[str, str]:
        """A mapping of column name to storage type."""
        return {column.name: column.stored_type for column in self.columns}

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in self.types.items()
        )

    def with_columns(self, *extra_columns: ColumnSpec) -> TableSpec:
        return replace(self, columns=self.columns + extra_columns)

    def without_columns(self, *names: str) -> TableSpec:
        return replace(
            self,
            columns=tuple(
                column for column in self.columns if column.name not in names
            ),
        )

    def stored_monthly(self, date_column: str) -> TableSpec:
        return replace(self, monthly_by=date_column)

    def stored_in_buckets(self, num_buckets: int | None) -> TableSpec:
        return replace(self, buckets=num_buckets)

    @classmethod
    def of(cls, schema: StructType, key: Sequence[str] = ()) -> TableSpec:
        """Build a spec from a DataFrame schema, with the primary ``key`` as its only constraint."""
        columns = (
            ColumnSpec(field.name, field.dataType.simpleString(), field.name in key)
            for field in schema
        )
        return cls(tuple(columns), tuple(key))

    def to_dict(self) -> dict:
        return asdict(self)

    @classmethod
    def from_dict(cls, data: dict) -> TableSpec:
        columns = tuple(ColumnSpec(**column) for column in data["columns"])
        return cls(columns, tuple(data["key"]), data["monthly_by"], data["buckets"])
