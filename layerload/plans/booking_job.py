"""Daily booking job: read three CSV inputs, then write a processed CSV and the booking_record table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from layerload.errors import DateParseError
from layerload.model import BOOKING, BOOKING_RECORD, BOOKING_RECORDS, CLIENT, HOTEL
from layerload.operators.bookings import (
    DEFAULT_RULES,
    BookingInputs,
    BookingRules,
    build_booking_records,
)
from layerload.plans.table_writes import WriteResult, recreate_table
from layerload.schema import TableSpec
from layerload.session import run_concurrently
from layerload.sources.csv_files import read_with_inferred_schema, write_csv
from layerload.sources.database import Database
from layerload.sources.extracts import Extract, ExtractArea
from layerload.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

PROCESSED_EXTRACT = "processed_bookings"
UNPARSEABLE_DATES_EXTRACT = "bookings_with_unreadable_dates"


@dataclass(frozen=True)
class BookingFiles:
    """Paths to the three CSV inputs, which have header rows. Each may be a file or a folder of part files.

    Set ``split_files`` for very large single files; see ``read_fields``.
    """

    bookings: str
    clients: str
    hotels: str
    split_files: bool = False


class BookingJob:
    """Transform and load bookings. Data is staged in ``extracts`` between the steps, so each can run independently."""

    def __init__(self, extracts: ExtractArea, rules: BookingRules = DEFAULT_RULES):
        self.extracts = extracts
        self.rules = rules

    def _read(
        self,
        path: str,
        spec: TableSpec,
        split_files: bool = False,
        store: Callable[[DataFrame], WriteResult] | None = None,
    ) -> DataFrame | WriteResult:
        spark = self.extracts.spark
        return read_with_inferred_schema(
            spark,
            path,
            spec.types,
            self.rules.missing,
            split_files=split_files,
            store=store,
        )

    def transform(self, inputs: BookingFiles, strict: bool = False) -> Extract:
        """Write enriched records as the new processed extract, routing those with unparseable dates to a side output.

        One Spark job writes both outputs. In ``strict`` mode, an unparseable date raises ``DateParseError`` and leaves
        the processed extract unchanged. The side output is still published with the records to fix.
        """
        spark = self.extracts.spark
        sources = (
            (inputs.bookings, BOOKING),
            (inputs.clients, CLIENT),
            (inputs.hotels, HOTEL),
        )
        input_dfs = run_concurrently(
            spark,
            *(partial(self._read, *source, inputs.split_files) for source in sources),
        )
        records_df = build_booking_records(BookingInputs(*input_dfs), self.rules)
        observation = Observation()
        observed_df = records_df.observe(
            observation, F.count_if(~F.col("readable")).alias("unreadable")
        )
        folder = self.extracts.new_folder(PROCESSED_EXTRACT)
        written_count = write_csv(observed_df, folder, partition_by=["readable"])
        unparseable_count = observation.get["unreadable"]

        def publish(name: str, extract: Extract) -> Extract:
            if not extract.records:
                write_csv(records_df.drop("readable").limit(0), extract.folder)
            return self.extracts.publish(name, extract)

        side_output = publish(
            UNPARSEABLE_DATES_EXTRACT,
            Extract(f"{folder}/readable=false", unparseable_count),
        )
        if unparseable_count:
            message = f"{unparseable_count} booking records have unreadable dates; see {side_output.folder}"
            if strict:
                raise DateParseError(message)
            logger.warning(message)
        return publish(
            PROCESSED_EXTRACT,
            Extract(f"{folder}/readable=true", written_count - unparseable_count),
        )

    def load(self, target: Warehouse | Database, table: str = BOOKING_RECORDS) -> int:
        """Atomically overwrite a table's schema and rows with the processed extract, and return the row count."""
        folder = self.extracts.current(PROCESSED_EXTRACT).folder
        if isinstance(target, Database):
            return target.replace_table(table, self._read(folder, BOOKING_RECORD))
        # The schema is inferred during the write, so nothing may be published until the types are confirmed.
        with target.atomically():
            return self._read(
                folder, BOOKING_RECORD, store=partial(recreate_table, target, table)
            ).rows

    def run(
        self,
        inputs: BookingFiles,
        target: Warehouse | Database,
        table: str = BOOKING_RECORDS,
        strict: bool = False,
    ) -> int:
        self.transform(inputs, strict)
        return self.load(target, table)
