"""Named CSV extracts, where each export fully replaces the previous version."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from layerload.errors import UnknownTableError
from layerload.sources import files
from layerload.sources.csv_files import DEFAULT_RECORD_BYTES, write_csv
from layerload.sources.ledger import Ledger, new_folder_name, find_unreferenced_folders
from layerload.sources.warehouse import Warehouse


def extract_name(database: str, schema: str, table: str) -> str:
    return f"{database}.{schema}.{table}"


@dataclass(frozen=True)
class Extract:
    """A folder of CSV part files with headers, and the number of records written to it."""

    folder: str
    records: int


class ExtractArea:
    """Manages versioned extracts under ``root/<name>.csv``.

    Each export is written to a new subfolder and published only once it is complete. A failed export therefore leaves
    the previous version in place, and concurrent readers of that version are unaffected.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)

    @classmethod
    def of(cls, warehouse: Warehouse) -> ExtractArea:
        """Return the extract area where a warehouse's jobs publish their files."""
        return cls(warehouse.spark, f"{warehouse.root}/extracts")

    def _home(self, name: str) -> str:
        if "/" in name:
            raise ValueError(f"an extract's name cannot hold a slash: {name!r}")
        return f"{self.root}/{name}.csv"

    def names(self) -> list[str]:
        """List the names of extracts that have a published export."""
        candidates = [
            name.removesuffix(".csv")
            for name in files.list_child_names(self.spark, self.root, "*.csv")
        ]
        return [name for name in candidates if self._current(name)]

    def new_folder(self, name: str) -> str:
        return f"{self._home(name)}/{new_folder_name()}"

    def publish(self, name: str, extract: Extract) -> Extract:
        """Commit already written files as the current export of ``name``."""
        ledger = Ledger(self.spark, self._home(name))
        ledger.add(ledger.latest_version() + 1, asdict(extract))
        return extract

    def export(
        self,
        name: str,
        df: DataFrame,
        fixed_fraction: bool = False,
        record_bytes: int = DEFAULT_RECORD_BYTES,
    ) -> Extract:
        """Write a DataFrame and publish it as the current export of ``name``."""
        folder = self.new_folder(name)
        record_count = write_csv(
            df, folder, fixed_fraction=fixed_fraction, record_bytes=record_bytes
        )
        return self.publish(name, Extract(folder, record_count))

    def hand_over(self, name: str, df: DataFrame) -> Extract:
        """Overwrite ``root/latest/<name>.csv`` with a DataFrame, giving any CSV reader a stable path to the latest data.

        The files are fully staged before the folders are swapped, and the previous files become a superseded export.
        Unlike ``export``, the swap disrupts concurrent readers and requires a copy on object stores.
        """
        staging = self.new_folder(name)
        backup = self.new_folder(name)
        target = f"{self.root}/latest/{name}.csv"
        record_count = write_csv(df, staging)
        files.move(self.spark, target, backup)
        try:
            files.move(self.spark, staging, target)
        except Exception:
            files.move(self.spark, backup, target)
            raise
        return Extract(target, record_count)

    def _current(self, name: str) -> Extract | None:
        ledger = Ledger(self.spark, self._home(name))
        version = ledger.latest_version()
        return Extract(**ledger.read(version)) if version else None

    def current(self, name: str) -> Extract:
        extract = self._current(name)
        if extract is None:
            raise UnknownTableError(f"{name} has not been exported to {self.root}")
        return extract

    def unused_folders(self) -> list[str]:
        """List the folders of superseded and failed exports for the storage retention job to clean up."""
        referenced = {self.current(name).folder for name in self.names()}
        base_paths = [
            f"{self.root}/{child}"
            for child in files.list_child_names(self.spark, self.root, "*.csv")
        ]
        return [
            folder
            for path in base_paths
            for folder in find_unreferenced_folders(self.spark, path, referenced)
        ]
