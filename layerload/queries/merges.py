"""Individual merges into the stage tables. Each returns the target table after the merge, unless it is a dry run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerload.functions.times import TimeWindow
from layerload.model import (
    ACTOR,
    BATCH,
    DIMENSION,
    FACT,
    PAYMENT,
    build_warehouse_tables,
)
from layerload.operators.merge import (
    DELETE_ONLY,
    INSERT,
    SYNC,
    UPDATE,
    UPDATE_ONLY,
    UPSERT,
    UPSERT_WHOLE_ROWS,
    MergeRule,
    plan_sync,
    window_sync_rule,
)
from layerload.plans import table_writes
from layerload.plans.table_merges import (
    merge_into,
    merge_tables,
    read_with_audit_columns,
)
from layerload.queries.workspace import (
    MARCH,
    read_payments_in_window,
    create_scratch_warehouse,
    table,
)
from layerload.sources.warehouse import MONTH_COLUMN

# Merging the full source joins and rewrites the entire fact table in any layout,
# so partitioning by month would only add a shuffle.
_UNPARTITIONED_TABLES = build_warehouse_tables(monthly=False)


def _merge_and_read(
    spark: SparkSession, data_dir: str, target: str, source: DataFrame, rule: MergeRule
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir)
    merge_into(warehouse, target, source, rule)
    return warehouse.read(target)


def _merge_with_audit(
    spark: SparkSession, data_dir: str, target: str, source: DataFrame, rule: MergeRule
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark, data_dir, specs=_UNPARTITIONED_TABLES)
    merge_into(warehouse, target, source, rule, audit=True)
    return read_with_audit_columns(warehouse, target)


def sync_payment_batch(
    spark: SparkSession, data_dir: str, window: TimeWindow = MARCH
) -> DataFrame:
    """Sync the batch table to exactly the keys in one window, updating the first changed column of each row."""
    return _merge_and_read(
        spark, data_dir, BATCH, read_payments_in_window(spark, data_dir, window), SYNC
    )


def plan_payment_sync(
    spark: SparkSession, data_dir: str, window: TimeWindow = MARCH
) -> DataFrame:
    """Dry-run ``sync_payment_batch`` and return the planned action for each key."""
    return plan_sync(
        table(spark, data_dir, "stage_payment_tmp"),
        read_payments_in_window(spark, data_dir, window),
        PAYMENT.key,
    )


def sync_actor_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the dimension with the source, updating at most one column per row, and include each row's ``action``."""
    return _merge_with_audit(
        spark, data_dir, DIMENSION, table(spark, data_dir, "actor"), SYNC
    ).select(*ACTOR.names, "action")


def upsert_payment_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch into the fact table: insert new keys and update the first changed column, without deletes."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    merge_tables(warehouse, FACT, BATCH, UPSERT)
    return warehouse.read(FACT)


def upsert_payment_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the fact table by month and upsert the batch, rewriting only the partitions that change."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    table_writes.replace_table(warehouse, FACT, warehouse.read(FACT), check_key=False)
    merge_tables(warehouse, FACT, BATCH, UPSERT)
    return warehouse.read_with_month(FACT).withColumnRenamed(
        MONTH_COLUMN, "payment_month"
    )


def upsert_payment_all_columns(
    spark: SparkSession, data_dir: str, window: TimeWindow = MARCH
) -> DataFrame:
    """Upsert one window into the fact table, updating all columns so the merge is idempotent."""
    return _merge_and_read(
        spark,
        data_dir,
        FACT,
        read_payments_in_window(spark, data_dir, window),
        UPSERT_WHOLE_ROWS,
    )


def sync_payment_window(
    spark: SparkSession, data_dir: str, window: TimeWindow = MARCH
) -> DataFrame:
    """Sync one window of the fact table with the source, including deletes, and leave other history unchanged."""
    return _merge_and_read(
        spark,
        data_dir,
        FACT,
        read_payments_in_window(spark, data_dir, window),
        window_sync_rule(window, "payment_date"),
    )


def upsert_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after single-column upserts converge, with the number of runs that changed each row.

    Each run updates exactly one column per changed row, so both can be derived from a single full-row merge.
    """
    fact_df = _merge_with_audit(
        spark, data_dir, FACT, table(spark, data_dir, "payment"), UPSERT_WHOLE_ROWS
    )
    action_col = F.col("action")
    run_count = (
        F.when(action_col == INSERT, 1)
        .when(action_col == UPDATE, F.size("changed_columns"))
        .otherwise(0)
    )
    return fact_df.select(*PAYMENT.names, run_count.alias("runs_changed"))


def merge_update_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each fact row's first changed column and report it in ``updated_column``, without inserts or deletes."""
    fact_df = _merge_with_audit(
        spark, data_dir, FACT, table(spark, data_dir, "payment"), UPDATE_ONLY
    )
    return fact_df.select(
        *PAYMENT.names, F.get("changed_columns", 0).alias("updated_column")
    )


def merge_delete_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete fact rows whose key is no longer in the source. The regular load never deletes them."""
    warehouse = create_scratch_warehouse(spark, data_dir, specs=_UNPARTITIONED_TABLES)
    merge_into(warehouse, FACT, table(spark, data_dir, "payment"), DELETE_ONLY)
    return warehouse.read(FACT)


def merge_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert source rows missing from the fact table, flagged as ``inserted``, without rewriting existing rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    new_segments = table_writes.insert_new_rows(
        warehouse, FACT, table(spark, data_dir, "payment")
    ).segments
    existing_segments = [
        segment for segment in warehouse.segments(FACT) if segment not in new_segments
    ]
    existing_df, new_df = (
        warehouse.read_segments(segments, PAYMENT)
        for segments in (existing_segments, new_segments)
    )
    return existing_df.withColumn("inserted", F.lit(False)).union(
        new_df.withColumn("inserted", F.lit(True))
    )


def append_above_last_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append source rows with keys above the fact table's high-water mark, the cheapest kind of incremental load."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    table_writes.append_above_last_key(
        warehouse, FACT, table(spark, data_dir, "payment")
    )
    return warehouse.read(FACT)
