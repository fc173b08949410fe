"""Tests for aggregate reports over booking records. All people, hotels and malformed dates are synthetic."""

import math
import re
from itertools import product

import pytest

from layerload.queries import bookings
from tests import awkward_tables
from tests.helpers import get_query_plan, collect_sorted_rows, settings, stages_run

REPORTS = [
    bookings.booking_hotel_month_revenue,
    bookings.booking_segment_totals,
    bookings.check_booking_record_nulls,
]


def write_edge_case_tables(data_dir, hot_client_id, client_ids) -> str:
    """Write edge-case tables with bookings skewed so that ``hot_client_id`` is the only salted key."""
    dates = ["2020-01-05", "25/1/2020", "2020/02/01", None, "NA", "soon"]
    costs = [(10.0, "EUR"), (math.inf, "GBP"), (math.nan, None), (-3.0, "")]
    rows = [
        (client_id, date, "twin", hotel_id, *cost)
        for client_id, date, hotel_id, cost in product(
            [None, 0, 1, 2, 404], dates, [None, 1, 2, 404], costs
        )
        for _ in range(200 if client_id == hot_client_id else 1)
    ]
    return awkward_tables.write(
        data_dir,
        booking=[*rows, (3, "soon", "twin", 1, 1.0, "GBP")],
        booking_client=[
            (client_id, 30, "Ann", client_type)
            for client_id, client_type in [
                *product(client_ids, "a"),
                (2, "a"),
                (2, "b"),
            ]
        ],
        hotel=[(hotel_id, "Grand", "Main St") for hotel_id in (None, 1, 2, 2)],
    )


@pytest.mark.parametrize("repeats", [0, 600], ids=["even", "hot client"])
def test_revenue_report_shuffles_and_sorts_bookings_once(spark, tmp_path, repeats):
    client_ids = [*range(3000 - repeats), *[7] * repeats]
    data_dir = awkward_tables.write(
        tmp_path,
        booking=[
            (client_id, "2020-01-05", "twin", hotel_id, 1.0, "GBP")
            for client_id in client_ids
            for hotel_id in range(20)
        ],
        booking_client=[(client_id, 30, "Ann", "a") for client_id in range(3000)],
        hotel=[(hotel_id, "Grand", "Main St") for hotel_id in range(20)],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2000"}), stages_run(
        spark
    ) as stages:
        report_df = bookings.booking_hotel_month_revenue(spark, data_dir)
        sort_nodes = re.findall(
            r"^\(\d+\) Sort$", get_query_plan(report_df), re.MULTILINE
        )
        assert [row[3:] for row in collect_sorted_rows(report_df)] == [
            (3000, 3000 - repeats, 3000.0, 1.0)
        ] * 20
    assert len(sort_nodes) == 2, "one for each side of the client join"
    assert 60_000 <= sum(stage.shuffleWriteRecords() for stage in stages) < 75_000
