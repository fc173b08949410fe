"""Read-only audits of the source, the stage tables and the extract archive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerload.functions.times import TimeWindow
from layerload.model import PAYMENT
from layerload.operators import extract_history, reconcile
from layerload.operators.duplicates import find_redundant_rows, find_duplicate_names
from layerload.operators.load_sequence import find_partially_updated_rows
from layerload.queries.workspace import MARCH, read_payments_in_window, table


def _read_source_and_fact(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "payment"), table(spark, data_dir, "stage_payment")


def _read_extracts_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, data_dir, "payment_extract"), table(
        spark, data_dir, "extract_run"
    )


def find_actor_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List actors with duplicate full names, along with each group's lowest id and size."""
    duplicates_df = find_duplicate_names(
        table(spark, data_dir, "actor"), "actor_id", ["first_name", "last_name"]
    )
    return duplicates_df.withColumnRenamed("first_id", "first_actor_id")


def find_double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payments that duplicate an earlier payment under a new id, inflating the totals."""
    duplicates_df = find_redundant_rows(table(spark, data_dir, "payment"), "payment_id")
    return duplicates_df.select(
        "payment_id", F.col("first_id").alias("original_id"), "group_size", "amount"
    )


def diff_source_and_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List payments that differ between the source and fact tables, along with the differing columns."""
    return reconcile.diff_by_key(
        *_read_source_and_fact(spark, data_dir), PAYMENT.key, "amount"
    )


def reconcile_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily row counts and amounts between the source and fact tables."""
    return reconcile.compute_daily_control_totals(
        *_read_source_and_fact(spark, data_dir), "payment_date", "amount", "payment_day"
    )


def months_to_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """List months whose late-arriving or corrected payments are not in the fact table, with the merges each needs."""
    return reconcile.find_outdated_months(
        *_read_source_and_fact(spark, data_dir), PAYMENT.key, "payment_date"
    )


def find_half_updated_payments(
    spark: SparkSession, data_dir: str, window: TimeWindow = MARCH
) -> DataFrame:
    """List fact rows that would still differ from the source after one regular load of ``window``."""
    batch_df = table(spark, data_dir, "stage_payment_tmp")
    fact_df = table(spark, data_dir, "stage_payment")
    return find_partially_updated_rows(
        read_payments_in_window(spark, data_dir, window), batch_df, fact_df, PAYMENT.key
    )


def find_late_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List late-arriving payments that were missing from an earlier extract covering their date."""
    return extract_history.find_late_arriving_rows(
        *_read_extracts_and_log(spark, data_dir), PAYMENT.key, "payment_date"
    )


def find_stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rows from extracts loaded out of order that would overwrite a newer version."""
    return extract_history.stale_overwrites(
        *_read_extracts_and_log(spark, data_dir), PAYMENT.key
    )


def compare_repeated_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source changes between consecutive extracts of the same window."""
    return extract_history.diff_repeated_windows(
        *_read_extracts_and_log(spark, data_dir), PAYMENT.key
    )


def payment_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each payment's version history from the extracts, since merges overwrite earlier versions."""
    return extract_history.build_version_history(
        table(spark, data_dir, "payment_extract"), PAYMENT.key
    )


def rebuild_fact_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2007, 5, 15)
) -> DataFrame:
    """Rebuild a point-in-time snapshot of the fact table as of ``moment``, using only the extracts."""
    return extract_history.get_snapshot_as_of(
        *_read_extracts_and_log(spark, data_dir), PAYMENT.key, "payment_date", moment
    )
