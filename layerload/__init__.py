"""Load and maintain a layered data warehouse with PySpark."""

from layerload.functions.times import TimeWindow
from layerload.plans.booking_job import BookingFiles, BookingJob
from layerload.plans.table_merges import merge_into
from layerload.plans.warehouse_load import SourceTable, WarehouseLoad
from layerload.schema import ColumnSpec, TableSpec
from layerload.session import build_session
from layerload.sources.extracts import ExtractArea
from layerload.sources.parquet_folder import ParquetFolder
from layerload.sources.warehouse import Warehouse

__version__ = "0.2.0"

__all__ = [
    "BookingFiles",
    "BookingJob",
    "ColumnSpec",
    "ExtractArea",
    "ParquetFolder",
    "SourceTable",
    "TableSpec",
    "TimeWindow",
    "Warehouse",
    "WarehouseLoad",
    "build_session",
    "merge_into",
]
