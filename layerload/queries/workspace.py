"""Scratch warehouse, extract area and default time windows shared by the built-in jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from layerload.functions.times import TimeWindow
from layerload.model import BATCH, DIMENSION, FACT, WAREHOUSE_TABLES
from layerload.operators.bookings import BookingInputs
from layerload.schema import TableSpec
from layerload.session import create_scratch_folder
from layerload.sources.extracts import ExtractArea
from layerload.sources.parquet_folder import ParquetFolder
from layerload.sources.warehouse import Warehouse

FEBRUARY = TimeWindow.month(2007, 2)
MARCH = TimeWindow.month(2007, 3)
MAY = TimeWindow.month(2007, 5)

# Maps each stage table to the source table that holds its initial snapshot.
STAGE_SNAPSHOTS = {
    DIMENSION: "stage_actor",
    BATCH: "stage_payment_tmp",
    FACT: "stage_payment",
}


def create_scratch_warehouse(
    spark: SparkSession,
    data_dir: str,
    initial_snapshots: Mapping[str, str] = STAGE_SNAPSHOTS,
    specs: Mapping[str, TableSpec] = WAREHOUSE_TABLES,
) -> Warehouse:
    """Create a warehouse from ``specs``. Tables in ``initial_snapshots`` reference the source files in place."""
    source = ParquetFolder(spark, data_dir)
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    warehouse.provision(
        specs,
        existing={
            table: source.path(name) for table, name in initial_snapshots.items()
        },
    )
    return warehouse


def create_empty_warehouse(
    spark: SparkSession, specs: Mapping[str, TableSpec] | None = None
) -> Warehouse:
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    warehouse.provision(specs or {})
    return warehouse


def create_scratch_extract_area(spark: SparkSession) -> ExtractArea:
    return ExtractArea(spark, create_scratch_folder(spark))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return ParquetFolder(spark, data_dir).table(name)


def read_payments_in_window(
    spark: SparkSession, data_dir: str, window: TimeWindow
) -> DataFrame:
    return ParquetFolder(spark, data_dir).rows_in("payment", "payment_date", window)


def get_booking_inputs(spark: SparkSession, data_dir: str) -> BookingInputs:
    bookings, clients, hotels = (
        table(spark, data_dir, name) for name in ("booking", "booking_client", "hotel")
    )
    return BookingInputs(bookings, clients, hotels)
