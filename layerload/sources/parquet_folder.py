"""Data source backed by a folder of Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerload.functions.times import TimeWindow
from layerload.model import SOURCE_TABLES
from layerload.schema import TableSpec


class Source(Protocol):
    """Interface for sources that read tables by name, such as ``ParquetFolder`` or ``Database``."""

    def table(self, name: str) -> DataFrame: ...

    def rows_in(self, name: str, time_column: str, window: TimeWindow) -> DataFrame: ...


class ParquetFolder:
    """Tables stored as ``folder/<name>.parquet``, each a single file or a folder of part files."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        specs: Mapping[str, TableSpec] = SOURCE_TABLES,
    ):
        self.spark = spark
        self._folder = str(folder).rstrip("/")
        self._specs = specs

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or infer the schema if none is declared."""
        reader = (
            self.spark.read.schema(self._specs[name].ddl)
            if name in self._specs
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    def rows_in(self, name: str, time_column: str, window: TimeWindow) -> DataFrame:
        """Return the rows of a table whose ``time_column`` falls within ``window``."""
        return self.table(name).filter(window.contains(F.col(time_column)))

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read a table with a declared schema as a stream that processes each new file once."""
        # By default Spark ignores files a week older than the newest one, which could drop late-arriving files.
        reader = self.spark.readStream.schema(self._specs[name].ddl).option(
            "maxFileAge", "36500d"
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # The file stream source requires a plain path to be a folder, whereas a glob can also match a single file.
        return reader.parquet(f"{self._folder}/{{{name}.parquet}}")
