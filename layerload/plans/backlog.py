"""Process a backlog of fact loads: a range of months, a log of extracts or a set of pending deliveries.

The result is identical to running each load separately, but the fact table is joined and written once per group of
loads. Each group is committed atomically with the list of completed loads, so a restart never applies a load twice.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerload.functions.times import (
    TimeWindow,
    month_starts,
    monthly_windows_containing,
)
from layerload.model import BATCH, FACT, LANDING_PAYMENT
from layerload.operators.constraints import validate_primary_key
from layerload.operators.history import find_candidate_matches
from layerload.operators.load_sequence import (
    UPSERT_VERSIONS,
    compute_batch_versions,
    get_final_batch,
    collect_arrivals,
    simulate_reloads,
    build_repeated_arrivals,
)
from layerload.operators.merge import UPSERT_WHOLE_ROWS
from layerload.plans.deliveries import Delivery, apply_table_layout, validate_deliveries
from layerload.plans.table_merges import merge_into, merge_tables
from layerload.plans.table_writes import replace_table
from layerload.session import materialize, temporary_folder
from layerload.sources.warehouse import Warehouse

LOADS_PER_PASS = 24


def apply_pending_loads(
    warehouse: Warehouse,
    job: str,
    loads: Sequence,
    get_arrivals: Callable[[list], DataFrame],
    loads_per_pass: int = LOADS_PER_PASS,
) -> list:
    """Apply the ``loads`` that ``job`` has not completed yet, in order, and return them.

    ``get_arrivals`` returns each key's arrivals for a list of loads. An empty load truncates the batch table.
    ``loads_per_pass`` limits both the versions held per key and the work lost if the job is interrupted.
    """
    completed = warehouse.mark(job, [])
    pending = [load for load in loads if str(load) not in completed]
    key = warehouse.spec(FACT).key
    for group in map(list, batched(pending, loads_per_pass)):
        with temporary_folder(warehouse.spark) as temp_dir, warehouse.atomically():
            versions_df = materialize(
                compute_batch_versions(get_arrivals(group), warehouse.read(BATCH), key),
                f"{temp_dir}/rows",
            )
            merge_into(
                warehouse, FACT, versions_df, UPSERT_VERSIONS, check_source=False
            )
            replace_table(
                warehouse,
                BATCH,
                get_final_batch(versions_df, key, len(group)),
                check_key=False,
            )
            completed += map(str, group)
            warehouse.set_mark(job, completed)
    return pending


def _load_position(loads: list, load: Column) -> Column:
    """Return the 1-based index of ``load`` in ``loads``, or 0 if it is not found."""
    return F.array_position(F.lit(loads), load).cast("int")


def backfill_months(
    warehouse: Warehouse,
    payments: DataFrame,
    first: date,
    last: date,
    job: str = "backfill",
    loads_per_pass: int = LOADS_PER_PASS,
) -> list[date]:
    """Load one window per month from ``first`` through ``last``. Use a new ``job`` name to reload completed months.

    A payment on the boundary between two windows is included in both loads.
    """
    spec = warehouse.spec(BATCH)
    payment_date = F.col("payment_date")

    def get_arrivals(months: list[date]) -> DataFrame:
        window_filters = (
            TimeWindow.month(month.year, month.month).contains(payment_date)
            for month in months
        )
        filtered_df = payments.filter(reduce(operator.or_, window_filters))
        validate_primary_key(filtered_df, spec.key, "the source of the backfill")
        load_no, prev_load_no = (
            F.coalesce(
                _load_position(
                    months, F.get(monthly_windows_containing(payment_date), i)
                ),
                F.lit(0),
            )
            for i in (0, 1)
        )
        load_nos = F.array_remove(F.array(load_no, prev_load_no), 0)
        return build_repeated_arrivals(
            filtered_df.withColumn("load_nos", load_nos), spec.key, spec.value_names
        )

    return apply_pending_loads(
        warehouse, job, month_starts(first, last), get_arrivals, loads_per_pass
    )


def replay_extracts(
    warehouse: Warehouse,
    rows: DataFrame,
    log_df: DataFrame,
    job: str = "replay",
    loads_per_pass: int = LOADS_PER_PASS,
) -> list[int]:
    """Replay archived extracts in the log's ``loaded_at`` order. Extracts missing from the log are ignored.

    Versions are not compared, so a late-arriving older extract overwrites newer values.
    """
    spec = warehouse.spec(BATCH)
    extract_id = F.col("extract_id")
    ordered_ids = [
        entry.extract_id
        for entry in sorted(log_df.select("loaded_at", "extract_id").collect())
    ]

    def get_arrivals(extract_ids: list[int]) -> DataFrame:
        numbered_df = rows.filter(extract_id.isin(extract_ids)).withColumn(
            "load_no", _load_position(extract_ids, extract_id)
        )
        return collect_arrivals(numbered_df, spec.key, spec.value_names)

    return apply_pending_loads(
        warehouse, job, ordered_ids, get_arrivals, loads_per_pass
    )


def stage_deliveries(
    warehouse: Warehouse,
    records: DataFrame,
    sent: Mapping[int, int] | None = None,
    job: str = "deliveries",
) -> list[Delivery]:
    """Validate, land and merge raw deliveries into the batch and fact tables. Rejected ones are logged and skipped."""
    pending_df = records.filter(
        ~F.col("delivery_no").isin(
            [int(delivery_no) for delivery_no in warehouse.mark(job, [])]
        )
    )
    deliveries = validate_deliveries(warehouse, LANDING_PAYMENT, pending_df, sent)
    for delivery in deliveries:
        delivery.report(LANDING_PAYMENT)
    accepted = {
        delivery.number: delivery.segment
        for delivery in deliveries
        if delivery.accepted
    }
    spec = warehouse.spec(LANDING_PAYMENT)

    def get_arrivals(delivery_nos: list[int]) -> DataFrame:
        delivery_dfs = (
            warehouse.read_segments([accepted[delivery_no]], spec).withColumn(
                "load_no", F.lit(load_no)
            )
            for load_no, delivery_no in enumerate(delivery_nos, start=1)
        )
        return collect_arrivals(
            reduce(DataFrame.union, delivery_dfs), spec.key, spec.value_names
        )

    if accepted:
        warehouse.publish(
            LANDING_PAYMENT,
            apply_table_layout(warehouse, LANDING_PAYMENT, accepted[max(accepted)]),
        )
        apply_pending_loads(warehouse, job, list(accepted), get_arrivals)
    return deliveries


def reload_until_stable(warehouse: Warehouse) -> DataFrame:
    """Bring the batch and fact tables to the state that repeated reloads converge to, and report each reload's changes.

    The final state is known in advance (both tables contain the full landing rows), so each table is written once.
    """
    landing_df = warehouse.read(LANDING_PAYMENT)
    spec = warehouse.spec(FACT)
    candidates_df = find_candidate_matches(warehouse.read(FACT), landing_df, spec)
    report_df = simulate_reloads(
        landing_df, warehouse.read(BATCH), candidates_df, spec.key
    )
    with warehouse.atomically():
        merge_tables(warehouse, FACT, LANDING_PAYMENT, UPSERT_WHOLE_ROWS)
        replace_table(warehouse, BATCH, landing_df, check_key=False)
    return report_df
