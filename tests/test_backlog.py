"""Tests that applying multiple loads in a single pass gives the same result as applying them sequentially."""

from datetime import date

import pytest

from layerload.model import (
    BATCH,
    EXTRACT_RUN,
    FACT,
    LANDING_PAYMENT,
    PAYMENT,
    PAYMENT_EXTRACT,
)
from layerload.plans import backlog
from layerload.plans.deliveries import land_with_quarantine
from layerload.queries import landing_sql, loads_sql
from layerload.queries.workspace import create_scratch_warehouse, table
from layerload.sources.warehouse import Warehouse
from tests.awkward_tables import EDGE_CASE_ROWS
from tests.helpers import (
    assert_matches_sql,
    create_dataframe,
    reference_incremental_load,
    payment,
    collect_sorted_rows,
)


@pytest.fixture
def staged(spark, awkward_dir):
    return create_scratch_warehouse(spark, awkward_dir)


def test_restarted_replay_applies_each_extract_exactly_once(
    spark, staged, awkward_dir, monkeypatch
):
    extracts_df = table(spark, awkward_dir, "payment_extract")
    runs_df = table(spark, awkward_dir, "extract_run")
    replay_order = [
        run[0]
        for run in sorted(
            EDGE_CASE_ROWS["extract_run"], key=lambda run: (run[4], run[0])
        )
    ]
    original_replace_table = backlog.replace_table
    calls = []

    def exit_on_second_call(*args, **kwargs):
        calls.append(args)
        if len(calls) == 2:
            raise SystemExit
        return original_replace_table(*args, **kwargs)

    monkeypatch.setattr(backlog, "replace_table", exit_on_second_call)
    with pytest.raises(SystemExit):
        backlog.replay_extracts(staged, extracts_df, runs_df, loads_per_pass=2)
    restarted = Warehouse(spark, staged.root)
    assert (
        backlog.replay_extracts(restarted, extracts_df, runs_df, loads_per_pass=4)
        == replay_order[2:]
    )
    assert backlog.replay_extracts(restarted, extracts_df, runs_df) == []

    landing_batches = [
        list(
            {
                row[1:]
                for row in EDGE_CASE_ROWS["payment_extract"]
                if row[0] == extract_id
            }
        )
        for extract_id in replay_order
    ]
    expected = reference_incremental_load(
        EDGE_CASE_ROWS["stage_payment_tmp"],
        EDGE_CASE_ROWS["stage_payment"],
        landing_batches,
    )
    assert (
        collect_sorted_rows(restarted.read(BATCH)),
        collect_sorted_rows(restarted.read(FACT)),
    ) == expected


def test_extended_backfill_skips_completed_months(spark, staged, awkward_dir):
    payments_df = table(spark, awkward_dir, "payment")
    backlog.backfill_months(staged, payments_df, date(2007, 2, 1), date(2007, 3, 31))
    assert backlog.backfill_months(
        staged, payments_df, date(2007, 2, 9), date(2007, 5, 1)
    ) == [
        date(2007, 4, 1),
        date(2007, 5, 1),
    ]
    assert_matches_sql(staged.read(FACT), loads_sql.FACT_AFTER_BACKFILL, awkward_dir)


def test_rejects_load_with_conflicting_rows_for_same_key(spark, warehouse):
    conflicting_df = create_dataframe(
        spark, [(2, *payment(1, 1)), (2, *payment(1, 2))], PAYMENT_EXTRACT
    )
    with pytest.raises(Exception, match="differing rows"):
        backlog.replay_extracts(
            warehouse,
            conflicting_df,
            create_dataframe(spark, EDGE_CASE_ROWS["extract_run"], EXTRACT_RUN),
        )
    assert warehouse.segments(FACT) == []


def test_staged_deliveries_are_not_merged_again(spark, staged, awkward_dir):
    records_df = table(spark, awkward_dir, "payment_csv")
    initial_deliveries = backlog.stage_deliveries(
        staged, records_df.filter("delivery_no <= 3")
    )
    assert {delivery.number: delivery.accepted for delivery in initial_deliveries} == {
        -2: True,
        1: False,
        2: True,
        3: False,
    }
    assert initial_deliveries[-1].faults == {"repeated keys": 1}
    assert [
        delivery.number
        for delivery in backlog.stage_deliveries(staged, records_df)
        if delivery.accepted
    ] == [5]
    assert [row[0] for row in collect_sorted_rows(staged.read(LANDING_PAYMENT))] == [
        3,
        901,
    ]
    assert_matches_sql(
        staged.read(FACT), landing_sql.FACT_AFTER_DELIVERIES, awkward_dir
    )


def test_quarantine_stores_raw_text_and_rejection_reason(
    spark, bare_warehouse, awkward_dir
):
    records_df = table(spark, awkward_dir, "payment_csv")
    land_with_quarantine(
        bare_warehouse, "landing.good", "landing.bad", records_df, PAYMENT
    )
    reasons = dict(
        collect_sorted_rows(
            bare_warehouse.read("landing.bad").select("csv_text", "reason")
        )
    )
    assert reasons["1,2,3"] == "*:malformed"
    assert reasons["7,32768,1,1,1.00,2007-03-02"] == "customer_id:out_of_range"
    assert reasons["+4,1,1,1,1.00,2007-03-01"] == "repeated_key"
    assert reasons[",,,,,"] == ";".join(f"{name}:missing" for name in PAYMENT.names)
    valid_df = bare_warehouse.read("landing.good")
    assert (
        len(bare_warehouse.segments("landing.good"))
        == valid_df.select("delivery_no").distinct().count()
    )
