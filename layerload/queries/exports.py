"""CSV exports, table copies via CSV, and ad hoc SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerload.functions.times import TimeWindow
from layerload.model import ACTOR, BOOKING_RECORDS, PAYMENT
from layerload.operators.bookings import build_booking_records
from layerload.plans import transfers
from layerload.plans.table_writes import recreate_table
from layerload.queries.workspace import (
    MARCH,
    MAY,
    get_booking_inputs,
    create_empty_warehouse,
    read_payments_in_window,
    create_scratch_extract_area,
    create_scratch_warehouse,
    table,
)
from layerload.schema import TableSpec
from layerload.session import create_small_df
from layerload.sources.csv_records import read_exported_records
from layerload.sources.extracts import Extract, extract_name
from layerload.sources.sql import preview, query_warehouse, run_query

BATCH_ROWS_NOT_IN_FACT = """
SELECT b.staff_id, count(*) AS batch_rows, count_if(f.payment_id IS NULL) AS rows_not_in_fact
FROM {stage}.payment_tmp b LEFT JOIN {stage}.payment f ON f.payment_id = b.payment_id
GROUP BY b.staff_id"""


def _get_extract_name(table_name: str) -> str:
    return extract_name("rentals", "public", table_name)


def _read_extract_records(
    spark: SparkSession, extract: Extract, spec: TableSpec
) -> DataFrame:
    """Read an extract's raw CSV records, each with the ID parsed from its first field."""
    records_df = read_exported_records(spark, extract.folder)
    return records_df.select(
        F.substring_index("csv_text", ",", 1).cast("bigint").alias(spec.names[0]),
        "csv_text",
    )


def export_actor_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all actors and return the raw CSV records."""
    actors_df = table(spark, data_dir, "actor")
    extract = create_scratch_extract_area(spark).export(
        _get_extract_name("actor"), actors_df, record_bytes=ACTOR.record_bytes
    )
    return _read_extract_records(spark, extract, ACTOR)


def export_payment_window_csv(
    spark: SparkSession, data_dir: str, condition: Column | str | None = None
) -> DataFrame:
    """Export payments matching ``condition`` (March 2007 by default) and return the raw CSV records."""
    condition = (
        MARCH.contains(F.col("payment_date")) if condition is None else condition
    )
    payments_df = table(spark, data_dir, "payment")
    extract = transfers.export_where(
        create_scratch_extract_area(spark),
        _get_extract_name("payment"),
        payments_df,
        condition,
    )
    return _read_extract_records(spark, extract, PAYMENT)


def export_payment_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the payment history as one extract per month, and return each extract's control totals."""
    extract_area = create_scratch_extract_area(spark)
    payments_df = table(spark, data_dir, "payment")
    monthly_totals = transfers.export_by_month(
        extract_area,
        _get_extract_name("payment_by_month"),
        payments_df,
        "payment_date",
        "amount",
    )
    schema = "window_start date, records bigint, shared_records bigint, amount_total decimal(20,2)"
    return create_small_df(spark, map(vars, monthly_totals), schema)


def export_booking_records(
    spark: SparkSession, data_dir: str, condition: Column | str = "client_id > 5"
) -> DataFrame:
    """Build the booking table, export rows matching ``condition``, and return source and exported row counts."""
    warehouse = create_empty_warehouse(spark)
    records_df = (
        build_booking_records(get_booking_inputs(spark, data_dir))
        .filter("readable")
        .drop("readable")
    )
    recreate_table(warehouse, BOOKING_RECORDS, records_df)
    stored_df = warehouse.read(BOOKING_RECORDS)
    counts = transfers.export_with_source_count(
        create_scratch_extract_area(spark), BOOKING_RECORDS, stored_df, condition
    )
    return create_small_df(
        spark, [vars(counts)], "source_rows bigint, exported_rows bigint"
    )


def copy_payments_via_csv(
    spark: SparkSession, data_dir: str, window: TimeWindow = MAY
) -> DataFrame:
    """Copy one window of payments into ``payment2`` via CSV with schema inference, and return that table."""
    warehouse = create_empty_warehouse(spark)
    payments_df = read_payments_in_window(spark, data_dir, window)
    copied_df = transfers.through_untyped_csv(
        create_scratch_extract_area(spark), _get_extract_name("payment"), payments_df
    )
    recreate_table(warehouse, "public.payment2", copied_df)
    return warehouse.read("public.payment2")


def round_trip_text_table(
    spark: SparkSession,
    data_dir: str,
    name: str = "documents",
    spec: TableSpec | None = None,
) -> DataFrame:
    """Export a free-text table to CSV and read it back, preserving every value."""
    return transfers.round_trip(
        create_scratch_extract_area(spark),
        _get_extract_name(name),
        table(spark, data_dir, name),
        spec,
    )


def preview_payment_query(
    spark: SparkSession,
    data_dir: str,
    query: str = "SELECT payment_id, customer_id FROM payment",
    names: Sequence[str] | None = ("payment_id", "customer_id"),
) -> DataFrame:
    """Query ``payment``, rename the result columns by position, and return the first five rows in ascending order."""
    return preview(
        run_query(spark, query, {"payment": table(spark, data_dir, "payment")}, names)
    )


def query_stage_sql(
    spark: SparkSession, data_dir: str, query: str = BATCH_ROWS_NOT_IN_FACT
) -> DataFrame:
    """Run SQL on the warehouse layers; by default, count batch rows missing from the fact table per staff member."""
    return query_warehouse(create_scratch_warehouse(spark, data_dir), query)
