"""Streaming refresh of a dimension table from the latest valid full dump."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from layerload.model import ACTOR, DIMENSION
from layerload.plans.deliveries import apply_table_layout, validate_deliveries
from layerload.schema import TableSpec
from layerload.sources.warehouse import Warehouse
from layerload.streaming.runner import apply_once_per_batch


def get_dump_status(warehouse: Warehouse, table: str = DIMENSION) -> dict:
    """Return the current dump number (``shown``), if any, and the validation errors of each ``rejected`` dump."""
    return warehouse.mark(f"dumps {table}", {"shown": None, "rejected": {}})


def refresh_from_dumps(
    records: DataFrame,
    warehouse: Warehouse,
    table: str = DIMENSION,
    spec: TableSpec = ACTOR,
    every: str | None = None,
) -> StreamingQuery:
    """Replace the table whenever a valid dump arrives with a higher ``delivery_no`` than the current one.

    Validation runs per micro-batch, so each dump must arrive in a single batch: do not limit the files per batch if a
    dump spans multiple files. A late-arriving older dump is validated but never published.
    """
    warehouse.provision({table: spec})

    def process_batch(batch_df: DataFrame) -> None:
        status = get_dump_status(warehouse, table)
        for dump in validate_deliveries(warehouse, table, batch_df):
            dump.report(table)
            if not dump.accepted:
                status["rejected"][str(dump.number)] = dump.faults
            elif status["shown"] is None or dump.number > status["shown"]:
                warehouse.publish(
                    table, apply_table_layout(warehouse, table, dump.segment)
                )
                status["shown"] = dump.number
        warehouse.set_mark(f"dumps {table}", status)

    return apply_once_per_batch(records, warehouse, table, process_batch, every)
