"""Streaming ingestion of bookings, replacing the daily full reload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from layerload.model import BOOKING_RECORD, BOOKING_RECORDS
from layerload.operators.bookings import (
    DEFAULT_RULES,
    BookingInputs,
    BookingRules,
    build_booking_records,
)
from layerload.sources import files
from layerload.sources.warehouse import Segment, Warehouse
from layerload.streaming.runner import apply_once_per_batch

UNPARSEABLE_DATES_TABLE = "bookings.unreadable_dates"


def ingest_bookings(
    inputs: BookingInputs,
    warehouse: Warehouse,
    rules: BookingRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Append records from the ``inputs.bookings`` stream to the booking table. Clients and hotels are static.

    Records with unparseable dates go to ``bookings.unreadable_dates``. A single partitioned write feeds both tables,
    and both appends are committed together. Bookings have no key, so they are not deduplicated.
    """
    tables = {"true": BOOKING_RECORDS, "false": UNPARSEABLE_DATES_TABLE}
    warehouse.provision(dict.fromkeys(tables.values(), BOOKING_RECORD))

    def process_batch(batch_df: DataFrame) -> None:
        folder = warehouse.new_folder(BOOKING_RECORDS)
        records_df = build_booking_records(
            BookingInputs(batch_df, inputs.clients, inputs.hotels), rules
        )
        records_df.write.partitionBy("readable").parquet(folder)
        for readable, partition_folder in files.list_partition_folders(
            warehouse.spark, folder, "readable"
        ).items():
            warehouse.publish(
                tables[readable],
                [*warehouse.segments(tables[readable]), Segment(partition_folder)],
            )

    return apply_once_per_batch(
        inputs.bookings, warehouse, BOOKING_RECORDS, process_batch, every
    )
