"""Streaming payment jobs. None uses a watermark, because corrections can arrive at any time and must not be dropped.

Job state therefore never expires. It is kept in tables partitioned by month rather than in a state store, which
would have to hold the full history on the executors. Each batch reads and rewrites only the affected partitions.

Rows are ranked by their source extract or delivery, never by arrival time, so the results do not depend on arrival
order or batch boundaries.
"""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from layerload.functions.rows import Rank, take_newer_row
from layerload.functions.times import in_months
from layerload.functions.values import exact_sum
from layerload.model import FACT, MONTHLY_PAYMENT, PAYMENT, PAYMENT_EXTRACT, RAW_RECORDS
from layerload.operators.merge import MergeRule, get_latest_per_key
from layerload.operators.records import validate_records
from layerload.plans.table_merges import merge_into
from layerload.plans.table_writes import append_rows, append_unseen, replace_table
from layerload.schema import ColumnSpec, TableSpec
from layerload.session import materialize, temporary_folder
from layerload.sources.warehouse import Warehouse
from layerload.streaming.runner import apply_once_per_batch

QUARANTINE_TABLE = "landing.payment_quarantine"
VERSIONS_TABLE = "stage.payment_versions"
DAILY_TOTALS_TABLE = "reports.daily_payment_totals"
COUNTED_PAYMENTS_TABLE = "reports.counted_payments"
RECEIPTS_TABLE = "reports.extract_receipts"
RECEIVED_PAYMENTS_TABLE = "reports.received_payments"

_QUARANTINE_SPEC = TableSpec((*RAW_RECORDS.columns, ColumnSpec("reason", "string")))
_VERSIONS_SPEC = replace(MONTHLY_PAYMENT, key=tuple(PAYMENT.names))
_CONTRIBUTIONS_SPEC = PAYMENT_EXTRACT.without_columns(
    "customer_id", "staff_id", "rental_id"
).stored_monthly("payment_date")
_COUNTED_PAYMENTS_SPEC = replace(_CONTRIBUTIONS_SPEC, key=("payment_id",))
_RECEIVED_PAYMENTS_SPEC = replace(_CONTRIBUTIONS_SPEC, key=("payment_id", "extract_id"))
_DAILY_TOTALS_SPEC = TableSpec(
    (
        ColumnSpec("payment_day", "date", required=True),
        ColumnSpec("payments", "bigint", required=True),
        ColumnSpec("amount_total", "decimal(20,2)", required=True),
    ),
    key=("payment_day",),
)
_RECEIPTS_SPEC = TableSpec(
    (
        ColumnSpec("extract_id", "bigint", required=True),
        ColumnSpec("logged", "boolean", required=True),
        ColumnSpec("rows_received", "bigint", required=True),
        ColumnSpec("payments", "bigint", required=True),
        ColumnSpec("amount_total", "decimal(20,2)", required=True),
        ColumnSpec("first_payment", "timestamp_ntz"),
        ColumnSpec("last_payment", "timestamp_ntz"),
    ),
    key=("extract_id",),
)


def _rank_by_extract(row: Column) -> Column:
    """Rank by ``extract_id``. Rows that predate the stream have a null ID and rank lowest."""
    return row["extract_id"]


def _rank_by_delivery(row: Column) -> Column:
    """Rank the latest delivery highest, breaking ties in favor of the lowest ``record_id``."""
    return row["delivery_no"] * F.lit(Decimal(2**64)) - row["record_id"]


def _upsert_latest(
    warehouse: Warehouse, table: str, rows: DataFrame, rank: Rank
) -> None:
    """Deduplicate the batch to the latest row per key and upsert it into the table.

    The deduplicated batch is materialized if the table already has data, because the merge then reads it more than
    once and plans according to its size.
    """
    spec = warehouse.spec(table)
    latest_df = get_latest_per_key(rows.select(*spec.names), spec.key, rank)
    with temporary_folder(warehouse.spark) as temp_folder:
        source_df = (
            materialize(latest_df, f"{temp_folder}/newest")
            if warehouse.segments(table)
            else latest_df
        )
        merge_into(
            warehouse,
            table,
            source_df,
            MergeRule(take_newer_row(rank)),
            check_source=False,
        )


def upsert_extracts(
    extract_rows: DataFrame,
    warehouse: Warehouse,
    table: str = FACT,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the row with the highest ``extract_id`` for each payment, storing that ID in the table."""
    with warehouse.atomically():
        warehouse.provision({table: MONTHLY_PAYMENT})
        warehouse.add_columns(table, ColumnSpec("extract_id", "bigint"))
    process_batch = partial(_upsert_latest, warehouse, table, rank=_rank_by_extract)
    return apply_once_per_batch(
        extract_rows, warehouse, f"{table}.from_extracts", process_batch, every
    )


def upsert_csv_records(
    records: DataFrame,
    warehouse: Warehouse,
    table: str = FACT,
    quarantine: str = QUARANTINE_TABLE,
    every: str | None = None,
) -> StreamingQuery:
    """Keep each payment at its valid record of the latest delivery, and set invalid records aside with a reason."""
    with warehouse.atomically():
        warehouse.provision({table: MONTHLY_PAYMENT, quarantine: _QUARANTINE_SPEC})
        warehouse.add_columns(
            table, ColumnSpec("delivery_no", "int"), ColumnSpec("record_id", "bigint")
        )
    is_valid = F.col("reason").isNull()

    def process_batch(batch_df: DataFrame) -> None:
        parsed_df = validate_records(batch_df, PAYMENT).withColumn(
            "csv_text", F.when(~is_valid, F.col("csv_text"))
        )
        with temporary_folder(warehouse.spark) as temp_folder:
            validated_df = materialize(parsed_df, f"{temp_folder}/validated")
            append_rows(warehouse, quarantine, validated_df.filter(~is_valid))
            _upsert_latest(
                warehouse, table, validated_df.filter(is_valid), _rank_by_delivery
            )

    return apply_once_per_batch(
        records, warehouse, f"{table}.from_records", process_batch, every
    )


def maintain_daily_totals(
    extract_rows: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update ``reports.daily_payment_totals``, counting only the latest version of each payment.

    A state table tracks each payment's contribution. Daily totals are recomputed for every month partition that a
    batch changes in that table, which retracts the old contribution of a payment whose amount or date changed.
    """
    warehouse.provision(
        {
            COUNTED_PAYMENTS_TABLE: _COUNTED_PAYMENTS_SPEC,
            DAILY_TOTALS_TABLE: _DAILY_TOTALS_SPEC,
        }
    )

    def process_batch(batch_df: DataFrame) -> None:
        old_segments = set(warehouse.segments(COUNTED_PAYMENTS_TABLE))
        _upsert_latest(warehouse, COUNTED_PAYMENTS_TABLE, batch_df, _rank_by_extract)
        changed_months = sorted(
            {
                segment.month
                for segment in old_segments
                ^ set(warehouse.segments(COUNTED_PAYMENTS_TABLE))
            }
        )
        if not changed_months:
            return
        payment_day = F.col("payment_date").cast("date").alias("payment_day")
        by_day = warehouse.read(COUNTED_PAYMENTS_TABLE, changed_months).groupBy(
            payment_day
        )
        recomputed_df = by_day.agg(
            F.count("*").alias("payments"),
            exact_sum(F.col("amount")).alias("amount_total"),
        )
        unchanged_df = warehouse.read(DAILY_TOTALS_TABLE).filter(
            ~in_months(F.col("payment_day"), changed_months)
        )
        replace_table(
            warehouse,
            DAILY_TOTALS_TABLE,
            unchanged_df.union(recomputed_df),
            check_key=False,
        )

    return apply_once_per_batch(
        extract_rows, warehouse, DAILY_TOTALS_TABLE, process_batch, every
    )


def pass_on_new_versions(
    extract_rows: DataFrame,
    warehouse: Warehouse,
    table: str = VERSIONS_TABLE,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate payment versions across batches and append the new ones. Existing files are never rewritten."""
    warehouse.provision({table: _VERSIONS_SPEC})
    return apply_once_per_batch(
        extract_rows, warehouse, table, partial(append_unseen, warehouse, table), every
    )


def _store_receipts(
    warehouse: Warehouse, extract_log: DataFrame, *increments: DataFrame
) -> None:
    dfs = [
        warehouse.read(RECEIPTS_TABLE),
        extract_log.select("extract_id", F.lit(True).alias("logged")),
        *increments,
    ]
    combined_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    receipts_df = combined_df.groupBy("extract_id").agg(
        (F.count_if("logged") > 0).alias("logged"),
        F.coalesce(F.sum("rows_received"), F.lit(0)).alias("rows_received"),
        F.coalesce(F.sum("payments"), F.lit(0)).alias("payments"),
        exact_sum(F.col("amount_total")).alias("amount_total"),
        F.min("first_payment").alias("first_payment"),
        F.max("last_payment").alias("last_payment"),
    )
    replace_table(warehouse, RECEIPTS_TABLE, receipts_df, check_key=False)


def maintain_receipts(
    extract_rows: DataFrame,
    extract_log: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``reports.extract_receipts``, with one row per extract that is logged or has sent rows.

    ``rows_received`` greater than ``payments`` indicates a resumed transfer, and zero indicates an empty extract. A
    state table tracks the payments already received from each extract.
    """
    with warehouse.atomically():
        if warehouse.provision(
            {
                RECEIPTS_TABLE: _RECEIPTS_SPEC,
                RECEIVED_PAYMENTS_TABLE: _RECEIVED_PAYMENTS_SPEC,
            }
        ):
            _store_receipts(warehouse, extract_log)

    def process_batch(batch_df: DataFrame) -> None:
        row_counts_df = batch_df.groupBy("extract_id").agg(
            F.count("*").alias("rows_received")
        )
        new_segments = append_unseen(
            warehouse, RECEIVED_PAYMENTS_TABLE, batch_df
        ).segments
        new_payments_by_extract = warehouse.read_segments(
            new_segments, _RECEIVED_PAYMENTS_SPEC
        ).groupBy("extract_id")
        payment_stats_df = new_payments_by_extract.agg(
            F.count("*").alias("payments"),
            exact_sum(F.col("amount")).alias("amount_total"),
            F.min("payment_date").alias("first_payment"),
            F.max("payment_date").alias("last_payment"),
        )
        _store_receipts(warehouse, extract_log, row_counts_df, payment_stats_df)

    return apply_once_per_batch(
        extract_rows, warehouse, RECEIPTS_TABLE, process_batch, every
    )
