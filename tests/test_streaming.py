"""Streaming jobs produce the same tables regardless of arrival order, batching and restarts."""

import os
import random
import time
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from layerload.model import (
    BOOKING_RECORDS,
    DIMENSION,
    FACT,
    SOURCE_TABLES,
    build_warehouse_tables,
)
from layerload.queries import bookings_sql, landing_sql, streams_sql
from layerload.queries.workspace import (
    get_booking_inputs,
    create_empty_warehouse,
    create_scratch_warehouse,
    table,
)
from layerload.sources.ledger import Ledger
from layerload.sources.parquet_folder import ParquetFolder
from layerload.sources.warehouse import Segment, Warehouse
from layerload.streaming import payments
from layerload.streaming.bookings import UNPARSEABLE_DATES_TABLE, ingest_bookings
from layerload.streaming.dimension import get_dump_status, refresh_from_dumps
from layerload.streaming.jobs import start_job
from tests.awkward_tables import EDGE_CASE_ROWS
from tests.helpers import (
    assert_matches_sql,
    sort_rows,
    payment,
    collect_sorted_rows,
    run_sql,
    write_parquet,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds a file to a table, dated a month before the previous one, and streams the table."""

    def add_file(table_name, rows):
        table_dir = tmp_path / f"{table_name}.parquet"
        file_index = len(list(table_dir.glob("*")))
        write_parquet(
            table_dir / f"{file_index}.parquet", rows, SOURCE_TABLES[table_name]
        )
        modified_at = time.time() - file_index * 30 * 86400
        os.utime(table_dir / f"{file_index}.parquet", (modified_at, modified_at))
        return ParquetFolder(spark, str(tmp_path)).stream(table_name)

    return add_file


@pytest.fixture
def run_with_stops(spark, deliver, monkeypatch):
    """Return a function that feeds a table's rows in three randomized batches, restarting the job for each.

    The second batch fails once before its commit. The third fails once just after its commit but before Spark
    checkpoints it, so Spark replays the batch.
    """
    original_commit = Ledger.add

    def fail_before_commit(*_):
        raise ConnectionError("stopped")

    def fail_after_commit(*args):
        original_commit(*args)
        raise ConnectionError("stopped")

    def run(table_name, job, warehouse=None):
        root = (warehouse or create_empty_warehouse(spark)).root
        rows = random.Random(3).sample(
            EDGE_CASE_ROWS[table_name], len(EDGE_CASE_ROWS[table_name])
        )
        for batch_index, failing_commit in enumerate(
            (None, fail_before_commit, fail_after_commit)
        ):
            stream_df = deliver(table_name, rows[batch_index::3])
            if failing_commit:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    patch.setattr(Ledger, "add", failing_commit)
                    job(stream_df, Warehouse(spark, root)).awaitTermination()
            job(stream_df, Warehouse(spark, root)).awaitTermination()
        return Warehouse(spark, root)

    return run


@pytest.mark.parametrize(
    "specs",
    [build_warehouse_tables(monthly=False), build_warehouse_tables()],
    ids=["flat", "monthly"],
)
def test_upserts_into_existing_fact_table(spark, awkward_dir, run_with_stops, specs):
    initial_warehouse = create_scratch_warehouse(spark, awkward_dir, specs=specs)
    warehouse = run_with_stops(
        "payment_extract", payments.upsert_extracts, initial_warehouse
    )
    assert_matches_sql(
        warehouse.read(FACT), streams_sql.FACT_WITH_LATEST_ROWS, awkward_dir
    )


def test_upserts_valid_csv_records_and_quarantines_invalid_ones(
    awkward_dir, run_with_stops
):
    warehouse = run_with_stops("payment_csv", payments.upsert_csv_records)
    assert_matches_sql(
        warehouse.read(FACT).drop("record_id"),
        streams_sql.LATEST_DELIVERED_PAYMENTS,
        awkward_dir,
    )
    invalid_ids = {
        error[0] for error in run_sql(landing_sql.PAYMENT_FIELD_ERRORS, awkward_dir)[1]
    }
    quarantined = collect_sorted_rows(warehouse.read(payments.QUARANTINE_TABLE))
    assert [row[:3] for row in quarantined] == sort_rows(
        row for row in EDGE_CASE_ROWS["payment_csv"] if row[0] in invalid_ids
    )
    assert all(row[3] for row in quarantined)


def test_versions_table_is_append_only(awkward_dir, run_with_stops):
    warehouse = run_with_stops("payment_extract", payments.pass_on_new_versions)
    assert_matches_sql(
        warehouse.read(payments.VERSIONS_TABLE),
        streams_sql.DISTINCT_VERSIONS,
        awkward_dir,
    )
    first_batch_segments = Ledger(warehouse.spark, warehouse.root).read(2)["tables"][
        payments.VERSIONS_TABLE
    ]["segments"]
    assert first_batch_segments
    assert {Segment(**segment) for segment in first_batch_segments} < set(
        warehouse.segments(payments.VERSIONS_TABLE)
    )


def test_daily_totals(awkward_dir, run_with_stops):
    warehouse = run_with_stops("payment_extract", payments.maintain_daily_totals)
    assert_matches_sql(
        warehouse.read(payments.DAILY_TOTALS_TABLE),
        streams_sql.DAILY_TOTALS,
        awkward_dir,
    )


def test_daily_totals_drop_days_with_no_remaining_payments(bare_warehouse, deliver):
    for extract_id, day in ((1, "2007-01-31"), (3, "2007-02-01"), (2, "2007-03-01")):
        stream_df = deliver(
            "payment_extract",
            [(extract_id, *payment(1, amount=f"{extract_id}.00", time=day))],
        )
        payments.maintain_daily_totals(stream_df, bare_warehouse).awaitTermination()
    assert collect_sorted_rows(bare_warehouse.read(payments.DAILY_TOTALS_TABLE)) == [
        (date(2007, 2, 1), 1, 3)
    ]


def test_running_stream_processes_new_files_one_per_batch(
    spark, bare_warehouse, deliver, tmp_path
):
    for payment_id in (1, 2):
        deliver("payment_extract", [(1, *payment(payment_id))])
    stream_df = ParquetFolder(spark, str(tmp_path)).stream(
        "payment_extract", max_files_per_batch=1
    )
    query = payments.pass_on_new_versions(
        stream_df, bare_warehouse, every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_parquet(
            tmp_path / "late.parquet",
            [(2, *payment(2)), (2, *payment(3))],
            SOURCE_TABLES["payment_extract"],
        )
        os.link(
            tmp_path / "late.parquet",
            tmp_path / "payment_extract.parquet" / "late.parquet",
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(bare_warehouse.read(payments.VERSIONS_TABLE)) == [
        payment(1),
        payment(2),
        payment(3),
    ]
    assert len(bare_warehouse.segments(payments.VERSIONS_TABLE)) == 3


@pytest.mark.parametrize("batches", [1, 2])
def test_stream_with_missing_checkpoint_fails_instead_of_skipping_rows(
    spark, bare_warehouse, deliver, tmp_path, batches
):
    for payment_id in range(batches):
        deliver("payment_extract", [(1, *payment(payment_id))])
    source = ParquetFolder(spark, str(tmp_path))
    marker_key = f"stream {payments.VERSIONS_TABLE}"
    start_job(
        "payment_versions", source, bare_warehouse, files_per_batch=1
    ).awaitTermination()
    assert bare_warehouse.mark(marker_key)["batch"] == batches - 1
    without_checkpoint = create_empty_warehouse(spark)
    without_checkpoint.set_mark(marker_key, bare_warehouse.mark(marker_key))
    with pytest.raises(StreamingQueryException, match="checkpoint is lost"):
        start_job("payment_versions", source, without_checkpoint).awaitTermination()


def test_receipts(spark, awkward_dir, run_with_stops):
    extract_log_df = table(spark, awkward_dir, "extract_run")
    warehouse = run_with_stops(
        "payment_extract",
        lambda df, target: payments.maintain_receipts(df, extract_log_df, target),
    )
    assert_matches_sql(
        warehouse.read(payments.RECEIPTS_TABLE),
        streams_sql.EXTRACT_RECEIPTS,
        awkward_dir,
    )


def test_bookings(spark, awkward_dir, run_with_stops):
    inputs = get_booking_inputs(spark, awkward_dir)
    warehouse = run_with_stops(
        "booking",
        lambda df, target: ingest_bookings(replace(inputs, bookings=df), target),
    )
    assert_matches_sql(
        warehouse.read(BOOKING_RECORDS), bookings_sql.BOOKING_TABLE, awkward_dir
    )
    unparseable_dates = {
        row.booking_date for row in warehouse.read(UNPARSEABLE_DATES_TABLE).collect()
    }
    assert {"soon", "29/2/2021"} <= unparseable_dates
    assert not {None, "", "NA", "2020-01-02"} & unparseable_dates


def test_dimension_refresh_skips_rejected_and_stale_dumps(spark, awkward_dir, deliver):
    warehouse = create_scratch_warehouse(spark, awkward_dir)
    active_dump_ids = []
    for dump_ids in ([4], [2, 3], [1, 5, 6]):
        stream_df = deliver(
            "actor_csv",
            [row for row in EDGE_CASE_ROWS["actor_csv"] if row[1] in dump_ids],
        )
        refresh_from_dumps(stream_df, warehouse).awaitTermination()
        active_dump_ids.append(get_dump_status(warehouse)["shown"])
        if active_dump_ids[-1] is None:
            assert collect_sorted_rows(warehouse.read(DIMENSION)) == sort_rows(
                EDGE_CASE_ROWS["stage_actor"]
            )
    assert (active_dump_ids, sorted(get_dump_status(warehouse)["rejected"])) == (
        [None, 2, 2],
        ["3", "4", "5", "6"],
    )
    assert_matches_sql(
        warehouse.read(DIMENSION), streams_sql.LATEST_VALID_DUMP, awkward_dir
    )
