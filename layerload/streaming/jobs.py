"""Named streaming jobs, each wired to its input tables in a source folder."""

from __future__ import annotations

from functools import partial

from pyspark.sql.streaming import StreamingQuery

from layerload.operators.bookings import BookingInputs
from layerload.sources.parquet_folder import ParquetFolder
from layerload.sources.warehouse import Warehouse
from layerload.streaming import payments
from layerload.streaming.bookings import ingest_bookings
from layerload.streaming.dimension import refresh_from_dumps

JOBS = (
    "payments",
    "payment_records",
    "payment_versions",
    "daily_totals",
    "receipts",
    "actors",
    "bookings",
)


def start_job(
    job: str,
    source: ParquetFolder,
    warehouse: Warehouse,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start or resume one of ``JOBS``. Warehouses are single-writer, so each concurrent job needs its own.

    ``files_per_batch`` splits a backlog into multiple micro-batches. It is ignored for actor dumps, which must each
    arrive in a single batch.
    """
    read_stream = partial(source.stream, max_files_per_batch=files_per_batch)
    match job:
        case "payments":
            return payments.upsert_extracts(
                read_stream("payment_extract"), warehouse, every=every
            )
        case "payment_records":
            return payments.upsert_csv_records(
                read_stream("payment_csv"), warehouse, every=every
            )
        case "payment_versions":
            return payments.pass_on_new_versions(
                read_stream("payment_extract"), warehouse, every=every
            )
        case "daily_totals":
            return payments.maintain_daily_totals(
                read_stream("payment_extract"), warehouse, every=every
            )
        case "receipts":
            extract_rows = read_stream("payment_extract")
            extract_log = source.table("extract_run")
            return payments.maintain_receipts(
                extract_rows, extract_log, warehouse, every=every
            )
        case "actors":
            return refresh_from_dumps(
                source.stream("actor_csv"), warehouse, every=every
            )
        case "bookings":
            inputs = BookingInputs(
                read_stream("booking"),
                source.table("booking_client"),
                source.table("hotel"),
            )
            return ingest_bookings(inputs, warehouse, every=every)
    raise ValueError(f"a streaming job is one of {JOBS}, not {job!r}")
