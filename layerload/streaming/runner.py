"""Exactly-once streaming writes to a warehouse."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from layerload.errors import LayerloadError
from layerload.sources import files
from layerload.sources.warehouse import Warehouse


def apply_once_per_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    process_batch: Callable[[DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch, committing its changes atomically with the batch ID.

    On restart, Spark replays the last batch, which is skipped if already committed. A query that has lost its
    checkpoint gets a new ID and restarts from batch 0, so it is rejected. If ``every`` is a trigger interval, such as
    ``"5 minutes"``, the query keeps running. Otherwise it processes the available data and stops.
    """
    marker_name = f"stream {job}"
    checkpoint = f"{warehouse.root}/_streams/{job}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.refresh()
        query_id = json.loads(
            files.read_text(warehouse.spark, f"{checkpoint}/metadata")
        )["id"]
        last_commit = warehouse.mark(marker_name, {"query": query_id, "batch": -1})
        if last_commit["query"] != query_id or batch_id < last_commit["batch"]:
            raise LayerloadError(
                f"{job} has published batch {last_commit['batch']}, but its checkpoint is lost"
            )
        if batch_id > last_commit["batch"]:
            with warehouse.atomically():
                process_batch(batch_df)
                warehouse.set_mark(marker_name, {"query": query_id, "batch": batch_id})

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(commit_batch)
        .trigger(**trigger)
        .option("checkpointLocation", checkpoint)
        .start()
    )
