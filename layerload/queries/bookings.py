"""The booking job, its downstream reports and audits of its inputs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from layerload.functions.dates import DEFAULT_FORMATS
from layerload.model import BOOKING_RECORD, BOOKING_RECORDS
from layerload.operators import booking_reports, date_reading
from layerload.operators.bookings import (
    DEFAULT_RULES,
    BookingRules,
    enrich_one_to_one,
    normalize_nulls,
)
from layerload.operators.profiling import profile_columns
from layerload.operators.sizing import repartition_small_input
from layerload.plans.booking_job import BookingFiles, BookingJob
from layerload.queries.workspace import (
    get_booking_inputs,
    create_empty_warehouse,
    create_scratch_extract_area,
    table,
)
from layerload.session import run_concurrently
from layerload.sources.csv_files import read_fields
from layerload.sources.extracts import ExtractArea

_INPUT_TABLES = ("booking", "booking_client", "hotel")


def _export_inputs_to_csv(extracts: ExtractArea, data_dir: str) -> BookingFiles:
    """Export the three input tables unchanged to CSV, the format the job expects."""
    spark = extracts.spark
    export_tasks = (
        partial(
            extracts.export, name, repartition_small_input(table(spark, data_dir, name))
        )
        for name in _INPUT_TABLES
    )
    return BookingFiles(
        *(extract.folder for extract in run_concurrently(spark, *export_tasks))
    )


def booking_transform(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Transform the three booking files into one enriched file with normalized dates and costs, and return its rows."""
    extracts = create_scratch_extract_area(spark)
    output_extract = BookingJob(extracts).transform(
        _export_inputs_to_csv(extracts, data_dir), strict
    )
    raw_df = read_fields(spark, output_extract.folder, BOOKING_RECORD.names)
    column_types = {**BOOKING_RECORD.types, "booking_date": "date"}
    return raw_df.select(
        *(raw_df[name].cast(dtype) for name, dtype in column_types.items())
    )


def booking_ingestion(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the full daily job (transform, then load) and return the booking table."""
    extracts = create_scratch_extract_area(spark)
    warehouse = create_empty_warehouse(spark)
    BookingJob(extracts).run(
        _export_inputs_to_csv(extracts, data_dir), warehouse, strict=strict
    )
    return warehouse.read(BOOKING_RECORDS)


def booking_enrich_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich bookings without dropping or duplicating rows, flagging unknown and conflicting ids."""
    return enrich_one_to_one(get_booking_inputs(spark, data_dir))


def booking_hotel_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate booking revenue by hotel, month and currency."""
    return booking_reports.hotel_month_revenue(get_booking_inputs(spark, data_dir))


def booking_segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate booking revenue in GBP by client type and room type, with subtotals and a grand total."""
    return booking_reports.segment_totals(
        get_booking_inputs(spark, data_dir)
    ).withColumnRenamed("total", "total_gbp")


def check_booking_record_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count booking records with a null client, date, room or hotel."""
    return booking_reports.count_record_nulls(get_booking_inputs(spark, data_dir))


def booking_currency_audit(
    spark: SparkSession, data_dir: str, rules: BookingRules = DEFAULT_RULES
) -> DataFrame:
    """Report the effect of the exchange rates in ``rules`` per currency code, including unconverted codes."""
    return booking_reports.audit_currencies(table(spark, data_dir, "booking"), rules)


def booking_unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bookings that the job drops because they have no matching client or hotel."""
    return booking_reports.find_unmatched_bookings(get_booking_inputs(spark, data_dir))


def booking_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate client and hotel ids and the extra records they cause through join fan-out."""
    return booking_reports.audit_join_fanout(get_booking_inputs(spark, data_dir))


def profile_booking_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, missing values and distinct values in every column of the three inputs."""
    return profile_columns(
        {name: normalize_nulls(table(spark, data_dir, name)) for name in _INPUT_TABLES}
    )


def normalize_booking_dates(
    spark: SparkSession, data_dir: str, formats: Sequence[str] = DEFAULT_FORMATS
) -> DataFrame:
    """Show how each date string is parsed when ``formats`` are tried in order, and flag ambiguous dates."""
    profile_df = date_reading.profile_date_strings(
        normalize_nulls(table(spark, data_dir, "booking")), "booking_date", formats
    )
    return profile_df.withColumnRenamed("rows", "bookings")


def guess_booking_date_format(
    spark: SparkSession, data_dir: str, name: str = "booking"
) -> DataFrame:
    """Parse each hotel's date strings using formats inferred from the data, reporting the confidence of each.

    ``name`` may be any table with ``hotel_id`` and ``booking_date`` columns, such as ``partner_booking``.
    """
    inferred_df = date_reading.infer_dates(
        normalize_nulls(table(spark, data_dir, name)), "booking_date", by=["hotel_id"]
    )
    return inferred_df.withColumnRenamed("rows", "bookings")


def resolve_dates_by_hotel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ambiguous booking date using the day/month order of the hotel's other bookings."""
    bookings_df = table(spark, data_dir, "booking").select(
        "client_id", "hotel_id", "booking_date"
    )
    resolved_df = date_reading.resolve_ambiguous_dates(
        bookings_df, "booking_date", "hotel_id"
    )
    return resolved_df.withColumnRenamed("booking_date", "date_text")
