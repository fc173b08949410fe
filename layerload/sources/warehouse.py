"""Layered warehouse of Parquet tables with atomic commits.

Data files under ``root/layer/table/<folder>`` are immutable. The ledger records each table's folders and spec,
along with job progress. Because a step's output and its progress marker are committed in the same entry, a
restarted job neither skips nor repeats a step.
"""

from __future__ import annotations

import copy
import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerload.errors import UnknownTableError
from layerload.functions.times import in_months
from layerload.schema import ColumnSpec, TableSpec
from layerload.session import create_empty_df
from layerload.sources import files
from layerload.sources.buckets import read_buckets
from layerload.sources.ledger import Ledger, new_folder_name, find_unreferenced_folders

MONTH_COLUMN = "stored_month"

_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z]\w*\.[A-Za-z]\w*")


@dataclass(frozen=True)
class Segment:
    """A folder of Parquet files, optionally one ``month`` partition (given as its first day) or ``bucketed`` by key."""

    folder: str
    month: str | None = None
    bucketed: bool = False


class Warehouse:
    """Handle to the warehouse under ``root``. Supports one writer at a time and any number of readers.

    Tables are named ``layer.table``. A handle sees a snapshot from when it was opened or last refreshed, plus
    its own changes. DataFrames read from it are unaffected by later commits.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._ledger = Ledger(spark, self.root)
        self._holding = False
        self.refresh()

    def refresh(self) -> None:
        """Load the latest committed version. This is a no-op inside a transaction."""
        if not self._holding:
            self.version = self._ledger.latest_version()
            self._state = (
                self._ledger.read(self.version)
                if self.version
                else {"tables": {}, "marks": {}}
            )

    @contextmanager
    def atomically(self) -> Iterator[None]:
        """Run the block as a transaction: commit all its changes on exit, or roll them back if it raises."""
        previous_state = copy.deepcopy(self._state)
        is_outermost = not self._holding
        self._holding = True
        try:
            yield
            if is_outermost and self._state != previous_state:
                self._ledger.add(self.version + 1, self._state)
                self.version += 1
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._holding = not is_outermost

    @property
    def tables(self) -> list[str]:
        return list(self._state["tables"])

    @property
    def layers(self) -> list[str]:
        return sorted({table.partition(".")[0] for table in self.tables})

    def provision(
        self, specs: Mapping[str, TableSpec], existing: Mapping[str, str] | None = None
    ) -> list[str]:
        """Create any missing tables and their layers, and return the names of the created tables.

        A table listed in ``existing`` initially references the Parquet files at that path, which are never copied
        or modified. Other new tables start empty. Tables already in the warehouse are unchanged.
        """
        existing = existing or {}
        new_tables = [table for table in specs if table not in self._state["tables"]]
        previous_layers = self.layers
        with self.atomically():
            for table in new_tables:
                segments = (
                    [Segment(files.qualify_path(self.spark, existing[table]))]
                    if table in existing
                    else []
                )
                self.publish(table, segments, specs[table])
            for layer in set(self.layers).difference(previous_layers):
                files.make_folder(self.spark, f"{self.root}/{layer}")
        return new_tables

    def add_columns(self, table: str, *columns: ColumnSpec) -> None:
        """Add nullable columns to a table's schema, skipping any it already has. Existing rows read them as null."""
        if any(column.required for column in columns):
            raise ValueError("a column that stored rows lack cannot be required")
        spec = self.spec(table)
        missing_columns = [
            column for column in columns if column.name not in spec.names
        ]
        if missing_columns:
            self.publish(
                table, self.segments(table), spec.with_columns(*missing_columns)
            )

    def _entry(self, table: str) -> dict:
        if table not in self._state["tables"]:
            raise UnknownTableError(
                f"{self.root} has no table {table}; it has {self.tables}"
            )
        return self._state["tables"][table]

    def spec(self, table: str) -> TableSpec:
        return TableSpec.from_dict(self._entry(table)["spec"])

    def segments(self, table: str) -> list[Segment]:
        return [
            Segment(**segment_dict) for segment_dict in self._entry(table)["segments"]
        ]

    def read(self, table: str, months: Collection[str] | None = None) -> DataFrame:
        """Read a table. If it is partitioned by month, optionally read only the given ``months``."""
        spec = self.spec(table)
        segments = self.segments(table)
        if months is None:
            return self.read_segments(segments, spec)
        df = self.read_segments(
            [segment for segment in segments if segment.month in (None, *months)], spec
        )
        if all(segment.month for segment in segments):
            return df
        return df.filter(in_months(F.col(spec.monthly_by), months))

    def read_segments(
        self, segments: Collection[Segment], spec: TableSpec
    ) -> DataFrame:
        """Read the given segments, whether or not they have been committed."""
        bucketed_folders = [segment.folder for segment in segments if segment.bucketed]
        unbucketed_folders = [
            segment.folder for segment in segments if not segment.bucketed
        ]
        dfs = (
            [read_buckets(self.spark, bucketed_folders, spec)]
            if bucketed_folders
            else []
        )
        if unbucketed_folders:
            dfs.append(self.spark.read.schema(spec.ddl).parquet(*unbucketed_folders))
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_empty_df(self.spark, spec.ddl)
        )

    def read_with_month(self, table: str) -> DataFrame:
        """Read a table partitioned by month, including its ``stored_month`` partition column."""
        schema = f"{self.spec(table).ddl}, {MONTH_COLUMN} date"
        folders_by_base_path: dict[str, list[str]] = {}
        for segment in self.segments(table):
            folders_by_base_path.setdefault(
                segment.folder.rpartition("/")[0], []
            ).append(segment.folder)
        dfs = [
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*folders)
            for base_path, folders in folders_by_base_path.items()
        ]
        return (
            reduce(DataFrame.union, dfs) if dfs else create_empty_df(self.spark, schema)
        )

    def _table_folder(self, table: str) -> str:
        if not _TABLE_NAME_PATTERN.fullmatch(table):
            raise ValueError(f"a table is named layer.table, not {table!r}")
        return f"{self.root}/{table.replace('.', '/')}"

    def new_folder(self, table: str) -> str:
        """Return a new output path for a table. Files written there are not visible until they are committed."""
        return f"{self._table_folder(table)}/{new_folder_name()}"

    def publish(
        self, table: str, segments: Iterable[Segment], spec: TableSpec | None = None
    ) -> None:
        """Replace the table's contents with ``segments``. If ``spec`` is given, also create or redefine the table."""
        self._table_folder(table)
        spec_dict = spec.to_dict() if spec else self._entry(table)["spec"]
        with self.atomically():
            self._state["tables"][table] = {
                "spec": spec_dict,
                "segments": [asdict(s) for s in segments],
            }

    def mark(self, name: str, default=None):
        """Return the progress marker stored under ``name``, or ``default`` if there is none."""
        return copy.deepcopy(self._state["marks"].get(name, default))

    def set_mark(self, name: str, value) -> None:
        """Store a job's progress marker, which can be any JSON-serializable value."""
        with self.atomically():
            self._state["marks"][name] = copy.deepcopy(value)

    def unused_folders(self) -> list[str]:
        """Return the folders that no table references: superseded data and output of failed writes.

        The warehouse never deletes files because it cannot track active readers. Pass this list to the storage
        retention job only while no load is running or waiting to be restarted.
        """
        referenced = {
            segment.folder for table in self.tables for segment in self.segments(table)
        }
        return [
            folder
            for table in self.tables
            for folder in find_unreferenced_folders(
                self.spark, self._table_folder(table), referenced
            )
        ]
