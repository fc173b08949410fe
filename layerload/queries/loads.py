"""End-to-end loads, from warehouse provisioning to the fact table."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerload.errors import ConstraintError
from layerload.functions.times import TimeWindow
from layerload.functions.values import exact_sum
from layerload.model import (
    BATCH,
    DIMENSION,
    FACT,
    LANDING_ACTOR,
    LANDING_PAYMENT,
    WAREHOUSE_TABLES,
    build_warehouse_tables,
)
from layerload.operators.merge import SYNC, UPSERT
from layerload.operators.sizing import estimate_bucket_count
from layerload.plans import backlog
from layerload.plans.inventory import describe_tables, count_table_rows
from layerload.plans.table_merges import merge_tables
from layerload.plans.table_writes import (
    compact_table,
    refresh_table,
    replace_table,
    truncate_table,
)
from layerload.plans.warehouse_load import (
    ACTOR_SOURCE,
    SourceTable,
    WarehouseLoad,
    build_payment_source,
)
from layerload.queries.workspace import (
    MARCH,
    STAGE_SNAPSHOTS,
    read_payments_in_window,
    create_scratch_warehouse,
    table,
)
from layerload.sources.parquet_folder import ParquetFolder
from layerload.sources.warehouse import Warehouse


def _create_stage_warehouse(
    spark: SparkSession, data_dir: str, *tables: str
) -> Warehouse:
    return create_scratch_warehouse(
        spark, data_dir, specs={name: WAREHOUSE_TABLES[name] for name in tables}
    )


def _build_load(
    data_dir: str, warehouse: Warehouse, *tables: SourceTable
) -> WarehouseLoad:
    """Build a load with no retry delay, since the caller blocks on the result."""
    return WarehouseLoad(
        ParquetFolder(warehouse.spark, data_dir),
        warehouse,
        tables,
        "first",
        retry_wait=0,
    )


def provision_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provision a warehouse that has only its dimension and fact tables, and list the columns of all five tables."""
    warehouse = _create_stage_warehouse(spark, data_dir, DIMENSION, FACT)
    warehouse.provision(WAREHOUSE_TABLES)
    return describe_tables(warehouse)


def refresh_actor_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh the actor dimension from the landing table and return it."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, {**STAGE_SNAPSHOTS, LANDING_ACTOR: "actor"}
    )
    refresh_table(warehouse, DIMENSION, LANDING_ACTOR)
    return warehouse.read(DIMENSION)


def actor_source_to_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all actors via a CSV extract and landing, and return the dimension (unchanged on a constraint violation)."""
    warehouse = _create_stage_warehouse(spark, data_dir, DIMENSION)
    _build_load(data_dir, warehouse, ACTOR_SOURCE).run().raise_for_failure(
        tolerate=(ConstraintError,)
    )
    return warehouse.read(DIMENSION)


def payment_source_to_stage(
    spark: SparkSession, data_dir: str, window: TimeWindow = MARCH
) -> DataFrame:
    """Load one payment window via a CSV extract, landing and the batch and fact merges, and return the fact table."""
    warehouse = _create_stage_warehouse(spark, data_dir, BATCH, FACT)
    _build_load(
        data_dir, warehouse, build_payment_source(window)
    ).run().raise_for_failure()
    return warehouse.read(FACT)


def payment_load_in_buckets(
    spark: SparkSession,
    data_dir: str,
    window: TimeWindow = MARCH,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket the batch and fact tables by key once, then load a window without shuffling historical data.

    Returns the fact table. If ``buckets`` is omitted, it is estimated from the batch table, which holds one month.
    """
    specs = build_warehouse_tables(
        buckets=buckets
        or estimate_bucket_count(table(spark, data_dir, "stage_payment_tmp"))
    )
    warehouse = create_scratch_warehouse(spark, data_dir, specs=specs)
    for name in (BATCH, FACT):
        compact_table(warehouse, name)
    _build_load(
        data_dir, warehouse, build_payment_source(window, specs[FACT])
    ).run().raise_for_failure()
    return warehouse.read(FACT)


def trace_payment_load(
    spark: SparkSession, data_dir: str, window: TimeWindow = MARCH
) -> DataFrame:
    """Load a window and return the merge's change log of inserted and updated fact rows."""
    warehouse = _create_stage_warehouse(spark, data_dir, BATCH, FACT)
    _build_load(
        data_dir, warehouse, replace(build_payment_source(window), log_changes=True)
    ).run().raise_for_failure()
    return warehouse.read(f"{FACT}_changes")


def run_warehouse(
    spark: SparkSession, data_dir: str, window: TimeWindow = MARCH
) -> DataFrame:
    """Run the whole load and report changes per table. A constraint violation aborts it with stage tables unchanged."""
    load = _build_load(
        data_dir,
        _create_stage_warehouse(spark, data_dir, *STAGE_SNAPSHOTS),
        ACTOR_SOURCE,
        build_payment_source(window),
    )
    load.run().raise_for_failure(tolerate=(ConstraintError,))
    return load.report()


def resume_payment_load(
    spark: SparkSession, data_dir: str, window: TimeWindow = MARCH
) -> DataFrame:
    """Simulate recovery: interrupt a fact load twice, complete it, rerun it, and return the batch and fact tables.

    Each attempt relies only on persisted state. The first stops after writing the batch table. The second writes
    the fact table's files and stops before committing them. The result matches a single uninterrupted load.
    """
    root = _create_stage_warehouse(spark, data_dir, BATCH, FACT).root

    def build_attempt() -> WarehouseLoad:
        return _build_load(
            data_dir, Warehouse(spark, root), build_payment_source(window)
        )

    first_attempt = build_attempt()
    first_attempt.run(first_attempt.steps[:-1]).raise_for_failure()
    second_attempt = build_attempt()
    with suppress(InterruptedError), second_attempt.warehouse.atomically():
        second_attempt.run().raise_for_failure()
        raise InterruptedError
    build_attempt().run().raise_for_failure()
    build_attempt().run().raise_for_failure()

    warehouse = Warehouse(spark, root)
    batch_df = warehouse.read(BATCH).select(
        F.lit("payment_tmp").alias("table_name"), "*"
    )
    return batch_df.union(warehouse.read(FACT).select(F.lit("payment"), "*"))


def _create_landed_warehouse(
    spark: SparkSession, data_dir: str, window: TimeWindow
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, data_dir)
    replace_table(
        warehouse, LANDING_PAYMENT, read_payments_in_window(spark, data_dir, window)
    )
    return warehouse


def truncate_landing_and_merge(
    spark: SparkSession, data_dir: str, window: TimeWindow = MARCH
) -> DataFrame:
    """Truncate a populated landing table and run both merges, emptying the batch table but keeping all fact rows."""
    warehouse = _create_landed_warehouse(spark, data_dir, window)
    tables = (LANDING_PAYMENT, BATCH, FACT)
    counts_before = count_table_rows(warehouse, tables)
    truncate_table(warehouse, LANDING_PAYMENT)
    merge_tables(warehouse, BATCH, LANDING_PAYMENT, SYNC)
    merge_tables(warehouse, FACT, BATCH, UPSERT)
    summary_dfs = (
        warehouse.read(name).agg(
            F.lit(name).alias("table_name"),
            F.lit(counts_before[name]).cast("bigint").alias("rows_before"),
            F.count("*").alias("rows_after"),
            exact_sum(F.col("amount")).alias("amount_after"),
        )
        for name in tables
    )
    return reduce(DataFrame.union, summary_dfs)


def reload_until_stable(
    spark: SparkSession, data_dir: str, window: TimeWindow = MARCH
) -> DataFrame:
    """Repeat the batch and fact merges on one landed window until they converge, and report changes per iteration."""
    return backlog.reload_until_stable(
        _create_landed_warehouse(spark, data_dir, window)
    )


def backfill_payment_months(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2007, 2, 1),
    last: date = date(2007, 5, 1),
) -> DataFrame:
    """Backfill a range of months in order and return the fact table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    backlog.backfill_months(warehouse, table(spark, data_dir, "payment"), first, last)
    return warehouse.read(FACT)


def replay_payment_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived extracts in their logged order and return the fact table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    backlog.replay_extracts(
        warehouse,
        table(spark, data_dir, "payment_extract"),
        table(spark, data_dir, "extract_run"),
    )
    return warehouse.read(FACT)
