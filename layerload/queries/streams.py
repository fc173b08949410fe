"""Streaming queries that process all available input in the data directory and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerload.model import BOOKING_RECORDS, DIMENSION, FACT, WAREHOUSE_TABLES
from layerload.queries.workspace import create_empty_warehouse, create_scratch_warehouse
from layerload.sources.parquet_folder import ParquetFolder
from layerload.sources.warehouse import Warehouse
from layerload.streaming.jobs import start_job
from layerload.streaming.payments import (
    DAILY_TOTALS_TABLE,
    RECEIPTS_TABLE,
    VERSIONS_TABLE,
)


def _run_to_completion(job: str, data_dir: str, warehouse: Warehouse) -> Warehouse:
    start_job(
        job, ParquetFolder(warehouse.spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse


def stream_payment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming extract rows into the fact table. An older extract never overwrites a newer one."""
    warehouse = create_scratch_warehouse(spark, data_dir, specs=WAREHOUSE_TABLES)
    return _run_to_completion("payments", data_dir, warehouse).read(FACT)


def stream_payment_csv_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse streaming CSV records, quarantine invalid ones, and keep the latest delivered row per payment."""
    return (
        _run_to_completion("payment_records", data_dir, create_empty_warehouse(spark))
        .read(FACT)
        .drop("record_id")
    )


def stream_payment_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streaming extract rows, emitting each distinct version of a payment once."""
    return _run_to_completion(
        "payment_versions", data_dir, create_empty_warehouse(spark)
    ).read(VERSIONS_TABLE)


def stream_daily_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily totals from streaming extract rows, accounting for corrections and changed payment dates."""
    return _run_to_completion(
        "daily_totals", data_dir, create_empty_warehouse(spark)
    ).read(DAILY_TOTALS_TABLE)


def stream_extract_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a receipt (row counts, total amount and date range) for each extract as its rows stream in."""
    return _run_to_completion("receipts", data_dir, create_empty_warehouse(spark)).read(
        RECEIPTS_TABLE
    )


def stream_actor_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the actor dimension from the latest valid dump as dumps stream in."""
    return _run_to_completion(
        "actors", data_dir, create_scratch_warehouse(spark, data_dir)
    ).read(DIMENSION)


def stream_booking_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich bookings as they stream in, appending them to the booking table."""
    return _run_to_completion("bookings", data_dir, create_empty_warehouse(spark)).read(
        BOOKING_RECORDS
    )
