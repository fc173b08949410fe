"""Ingestion and validation of the raw CSV deliveries archived in ``actor_csv`` and ``payment_csv``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerload.model import ACTOR, FACT, LANDING_ACTOR, LANDING_PAYMENT, PAYMENT
from layerload.operators.inference import infer_types
from layerload.operators.records import (
    LOADED,
    find_field_errors,
    repeated_keys,
    split_fields,
)
from layerload.plans.backlog import stage_deliveries
from layerload.plans.deliveries import (
    append_deliveries,
    land_deliveries,
    land_with_quarantine,
)
from layerload.queries.workspace import (
    create_empty_warehouse,
    create_scratch_warehouse,
    table,
)
from layerload.schema import TableSpec
from layerload.session import create_scratch_folder, create_small_df
from layerload.sources.csv_records import read_deliveries, write_deliveries

_ERROR_COLUMNS = ("record_id", "column_name", "delivery_no", "fault")


def _restore_deliveries(
    spark: SparkSession, data_dir: str, archive: str, spec: TableSpec
) -> tuple[DataFrame, dict[int, int]]:
    """Restore archived deliveries as CSV files with headers, and return their records and per-delivery counts."""
    folder = f"{create_scratch_folder(spark)}/deliveries"
    record_counts = write_deliveries(
        table(spark, data_dir, archive), folder, spec.names
    )
    return read_deliveries(spark, folder, spec), record_counts


def _land_and_read(
    spark: SparkSession, data_dir: str, archive: str, target: str, spec: TableSpec
) -> DataFrame:
    warehouse = create_empty_warehouse(spark, {target: spec})
    land_deliveries(
        warehouse, target, *_restore_deliveries(spark, data_dir, archive, spec)
    )
    return warehouse.read(target)


def load_landing_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each actor delivery atomically, in order, and return the landing table (the last valid delivery)."""
    return _land_and_read(spark, data_dir, "actor_csv", LANDING_ACTOR, ACTOR)


def load_landing_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each payment delivery atomically, in order, and return the landing table (the last valid delivery)."""
    return _land_and_read(spark, data_dir, "payment_csv", LANDING_PAYMENT, PAYMENT)


def landing_load_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment deliveries into the landing table and return one audit row per delivery.

    ``rows_before`` counts old rows remaining when the new ones were inserted: 0 if accepted, null if rejected.
    """
    warehouse = create_empty_warehouse(spark, {LANDING_PAYMENT: PAYMENT})
    audit_rows = [
        {
            "delivery_no": result.delivery.number,
            "records": result.delivery.records,
            "accepted": result.delivery.accepted,
            "rows_before": (
                result.table_rows - result.delivery.records
                if result.delivery.accepted
                else None
            ),
            "rows_after": result.table_rows,
        }
        for result in land_deliveries(
            warehouse, LANDING_PAYMENT, table(spark, data_dir, "payment_csv")
        )
    ]
    schema = "delivery_no int, records bigint, accepted boolean, rows_before bigint, rows_after bigint"
    return create_small_df(spark, audit_rows, schema)


def append_payment_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the payment deliveries to a table with a primary key, and report its totals after each attempt."""
    warehouse = create_empty_warehouse(spark, {LANDING_PAYMENT: PAYMENT})
    records_df, record_counts = _restore_deliveries(
        spark, data_dir, "payment_csv", PAYMENT
    )
    audit_rows = [
        {
            "delivery_no": result.delivery.number,
            "accepted": result.delivery.accepted,
            "total_rows": result.table_rows,
            "amount_total": result.table_amount,
        }
        for result in append_deliveries(
            warehouse, LANDING_PAYMENT, records_df, record_counts, "amount"
        )
    ]
    return create_small_df(
        spark,
        audit_rows,
        "delivery_no int, accepted boolean, total_rows bigint, amount_total decimal(20,2)",
    )


def payment_deliveries_to_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each valid payment delivery through landing and the batch and fact merges, and return the fact table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    stage_deliveries(
        warehouse, *_restore_deliveries(spark, data_dir, "payment_csv", PAYMENT)
    )
    return warehouse.read(FACT)


def _quarantine_and_read(
    spark: SparkSession, data_dir: str, archive: str, spec: TableSpec
) -> DataFrame:
    warehouse = create_empty_warehouse(spark)
    land_with_quarantine(
        warehouse,
        "landing.loaded",
        "landing.quarantine",
        table(spark, data_dir, archive),
        spec,
    )
    columns = ["record_id", "delivery_no", "status", *spec.names]
    loaded_df = warehouse.read("landing.loaded").withColumn("status", F.lit(LOADED))
    return loaded_df.select(*columns).union(
        warehouse.read("landing.quarantine").select(*columns)
    )


def load_actor_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid actor records, quarantine the rest, and return every record with its ``status``."""
    return _quarantine_and_read(spark, data_dir, "actor_csv", ACTOR)


def load_payment_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid payment records, quarantine the rest, and return every record with its ``status``."""
    return _quarantine_and_read(spark, data_dir, "payment_csv", PAYMENT)


def check_actor_csv_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every actor field that is missing, too long or unparseable, so the delivery can be corrected."""
    return find_field_errors(table(spark, data_dir, "actor_csv"), ACTOR).select(
        *_ERROR_COLUMNS
    )


def check_payment_csv_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every payment field that is missing, unparseable or out of range, so the delivery can be corrected."""
    return find_field_errors(table(spark, data_dir, "payment_csv"), PAYMENT).select(
        *_ERROR_COLUMNS
    )


def check_payment_csv_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate payment IDs within each delivery."""
    return repeated_keys(table(spark, data_dir, "payment_csv"), PAYMENT)


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types each payment delivery would have if loaded without an explicit schema."""
    fields_df = split_fields(
        table(spark, data_dir, "payment_csv"), PAYMENT.names
    ).filter("well_formed")
    return infer_types(fields_df, PAYMENT.names, by=["delivery_no"])
