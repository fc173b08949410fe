"""Tests that estimates stay within their error bounds and models beat simple baselines on held-out rows."""

import math
import random
import statistics
from bisect import bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from layerload.model import PAYMENT
from layerload.operators.cost_model import CostModel
from layerload.operators.key_summary import KeySummary
from layerload.operators.sketches import find_frequent_values, estimate_key_splits
from layerload.operators.volume_model import check_daily_volume
from layerload.queries import estimates
from layerload.queries.sql_parts import BOOKING_DAY
from tests.helpers import (
    assert_same_rows,
    create_dataframe,
    payment,
    collect_sorted_rows,
    run_sql,
)

COST_IN_GBP_SQL = "CASE WHEN NOT isnan(booking_cost) THEN booking_cost * if(currency = 'EUR', 0.8::DOUBLE, 1) END"
CONVERTIBLE_BOOKINGS_SQL = "booking WHERE currency IN ('GBP', 'EUR')"
MAY_DATES = [date(2007, 5, day) for day in range(1, 32)]


@pytest.fixture(params=["larger_sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir")


def query_exact_rows(sql, folder):
    return run_sql(sql, folder)[1]


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    exact_rows = query_exact_rows(
        """SELECT month, count(*), count(DISTINCT payment_id), count(DISTINCT customer_id), count(DISTINCT rental_id)
           FROM (SELECT *, date_trunc('month', payment_date)::DATE AS month FROM payment_extract)
           GROUP BY ROLLUP (month) ORDER BY month NULLS FIRST""",
        folder,
    )
    for actual, expected in zip(
        collect_sorted_rows(estimates.approx_monthly_distincts(spark, folder)),
        exact_rows,
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.03)


def test_approx_cost_quantiles_are_within_rank_error(spark, folder):
    sql = f"""SELECT hotel_id, list_sort(list({COST_IN_GBP_SQL})) FROM {CONVERTIBLE_BOOKINGS_SQL}
              AND isfinite(booking_cost) AND hotel_id IS NOT NULL GROUP BY hotel_id"""
    costs_by_hotel = dict(query_exact_rows(sql, folder))
    result = estimates.approx_booking_cost_quantiles(spark, folder).collect()
    assert {row.hotel_id: row.bookings for row in result} == {
        hotel: len(values) for hotel, values in costs_by_hotel.items()
    }
    for hotel, count, *quantiles in result:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(1, math.floor((probability - 0.005) * count))
            max_rank = min(count, math.ceil((probability + 0.005) * count + 1))
            assert (
                costs_by_hotel[hotel][min_rank - 1]
                <= estimate
                <= costs_by_hotel[hotel][max_rank - 1]
            )


def test_approx_hot_keys_are_within_error_bounds(spark, folder):
    result = estimates.approx_hot_keys(spark, folder).collect()
    for key_column in ("payment.customer_id", "booking.client_id", "booking.hotel_id"):
        table, column = key_column.split(".")
        exact_counts = Counter(
            value
            for (value,) in query_exact_rows(
                f"SELECT {column} FROM {table} WHERE {column} NOTNULL", folder
            )
        )
        estimated_counts = {
            row.key_value: row.estimated_rows
            for row in result
            if row.key_column == key_column
        }
        assert {
            value
            for value, count in exact_counts.items()
            if count >= 0.01 * exact_counts.total()
        } <= set(estimated_counts)
        for value, estimate in estimated_counts.items():
            assert exact_counts[value] >= 0.005 * exact_counts.total()
            assert abs(estimate - exact_counts[value]) <= 0.001 * exact_counts.total()


def test_hot_key_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    keys_df = spark.range(400_000, numPartitions=5).select(
        F.when(id_col % 100 == 0, -1).otherwise(id_col)
    )
    ((_, value, estimate),) = find_frequent_values({"keys": keys_df}, 0.0075).collect()
    assert (value, estimate) == (-1, pytest.approx(4000, abs=400))


def assert_even_splits(bounds, sorted_ids):
    assert [split_number for split_number, _ in bounds] == (
        list(range(1, 32)) if sorted_ids else []
    )
    assert [bound for _, bound in bounds] == sorted(bound for _, bound in bounds)
    for split_number, bound in bounds:
        assert (
            abs(bisect_right(sorted_ids, bound) - len(sorted_ids) * split_number / 32)
            <= 0.002 * len(sorted_ids) + 1
        )


def test_key_splits_are_balanced(spark, folder):
    ids = [
        value
        for (value,) in query_exact_rows(
            "SELECT payment_id FROM payment ORDER BY 1", folder
        )
    ]
    assert_even_splits(
        collect_sorted_rows(estimates.approx_key_splits(spark, folder)), ids
    )


def test_key_splits_handle_ids_beyond_double_precision(spark):
    ids = range(2**62, 2**62 + 100_000)
    assert_even_splits(
        collect_sorted_rows(
            estimate_key_splits(spark.range(ids.start, ids.stop), "id", 32)
        ),
        ids,
    )


def test_new_key_screen_has_no_false_negatives_and_few_false_positives(spark, folder):
    is_known = dict(
        query_exact_rows(
            "SELECT payment_id, payment_id IN (SELECT payment_id FROM stage_payment) FROM payment",
            folder,
        )
    )
    screened_rows = collect_sorted_rows(estimates.approx_new_key_screen(spark, folder))
    assert [key for key, _ in screened_rows] == sorted(is_known)
    assert all(maybe_known for key, maybe_known in screened_rows if is_known[key])
    false_positive_flags = [
        maybe_known for key, maybe_known in screened_rows if not is_known[key]
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 10


def test_full_key_summary_is_compact_and_reusable_across_batches(spark, tmp_path):
    num_keys = 300_000
    KeySummary.build(spark.range(num_keys), ["id"], str(tmp_path))
    assert sum(path.stat().st_size for path in tmp_path.rglob("*")) <= 4 * num_keys
    batch_df = spark.range(2 * num_keys).select(F.col("id").cast("int"))
    maybe_known_df = (
        KeySummary.load(spark, str(tmp_path)).screen(batch_df).filter("maybe_known")
    )
    assert maybe_known_df.filter(F.col("id") < num_keys).count() == num_keys
    assert maybe_known_df.filter(F.col("id") >= num_keys).count() <= 0.015 * num_keys


def test_booking_costs_are_predicted_for_held_out_and_missing_cost_rows(spark, folder):
    expected_sql = f"""SELECT client_id, hotel_id, room_type, day, if(cost IS NULL, 'fill', 'test'), cost
                 FROM (SELECT *, {BOOKING_DAY} AS day, {COST_IN_GBP_SQL} AS cost FROM {CONVERTIBLE_BOOKINGS_SQL})
                 WHERE day >= DATE '2022-07-01' AND cost > 0 AND isfinite(cost) OR day NOTNULL AND cost IS NULL"""
    result = estimates.learn_booking_cost(spark, folder).collect()
    assert_same_rows(
        [row[:-1] for row in result], query_exact_rows(expected_sql, folder)
    )
    assert all(0 < row.predicted_gbp < math.inf for row in result)


def test_cost_model_beats_hotel_room_median_baseline(spark, larger_sample_dir):
    training_sql = f"""SELECT hotel_id, room_type, {COST_IN_GBP_SQL} FROM {CONVERTIBLE_BOOKINGS_SQL}
                   AND {BOOKING_DAY} < DATE '2022-07-01' AND booking_cost > 0 AND isfinite(booking_cost)"""
    costs_by_group = defaultdict(list)
    for hotel, room_type, cost in query_exact_rows(training_sql, larger_sample_dir):
        costs_by_group[hotel, room_type].append(cost)
    group_medians = {
        group: statistics.median(values) for group, values in costs_by_group.items()
    }
    global_median = statistics.median(
        cost for values in costs_by_group.values() for cost in values
    )
    held_out = (
        estimates.learn_booking_cost(spark, larger_sample_dir)
        .filter("role = 'test'")
        .collect()
    )
    model_error = statistics.median(
        abs(row.predicted_gbp - row.cost_gbp) for row in held_out
    )
    baseline_error = statistics.median(
        abs(group_medians.get((r.hotel_id, r.room_type), global_median) - r.cost_gbp)
        for r in held_out
    )
    assert model_error < baseline_error


def test_cost_model_learns_feature_interactions_and_can_be_reloaded(spark, tmp_path):
    bookings_df = spark.range(400).selectExpr(
        "id % 2 AS hotel_id",
        "if(id % 4 < 2, 'single', 'suite') AS room_type",
        "DATE '2021-01-01' AS booking_date",
        "CASE WHEN id < 8 THEN 1e6 WHEN id % 4 IN (0, 3) THEN 50d ELSE 200d END AS cost",
    )
    CostModel.fit(bookings_df, "cost", str(tmp_path))
    predictions = (
        CostModel.load(spark, str(tmp_path))
        .predict(bookings_df.filter("cost < 1e6").distinct())
        .collect()
    )
    assert [row.predicted_cost for row in predictions] == pytest.approx(
        [row.cost for row in predictions], rel=0.1
    )


def test_daily_volume_reports_counts_and_flags_low_volume(spark, folder):
    daily_counts = dict(
        query_exact_rows(
            "SELECT payment_date::DATE, count(*) FROM payment GROUP BY 1", folder
        )
    )
    result = collect_sorted_rows(estimates.learn_daily_volume(spark, folder))
    assert [row[:2] for row in result] == [
        (day, daily_counts.get(day, 0)) for day in MAY_DATES
    ]
    assert all(
        0 <= expected < math.inf and is_low_volume == (actual < expected / 2)
        for _, actual, expected, is_low_volume in result
    )
    if not daily_counts:
        assert {row[2] for row in result} == {0}


def test_volume_model_beats_weekday_mean_baseline(spark, larger_sample_dir):
    daily_counts = dict(
        query_exact_rows(
            "SELECT payment_date::DATE, count(*) FROM payment GROUP BY 1",
            larger_sample_dir,
        )
    )
    training_days = [
        min(daily_counts) + timedelta(days=n)
        for n in range((MAY_DATES[0] - min(daily_counts)).days)
    ]
    weekday_means = [
        statistics.mean(
            daily_counts.get(day, 0)
            for day in training_days
            if day.weekday() == weekday
        )
        for weekday in range(7)
    ]
    result = estimates.learn_daily_volume(spark, larger_sample_dir).collect()
    model_error = sum(abs(row.expected_rows - row.actual_rows) for row in result)
    assert model_error < sum(
        abs(weekday_means[row.payment_day.weekday()] - row.actual_rows)
        for row in result
    )


def test_outage_is_flagged_and_forecast_ignores_outliers_and_future_rows(spark):
    rng = random.Random(2)
    outage_days = {date(2007, 4, 24), date(2007, 5, 8)}
    days = [MAY_DATES[-1] - timedelta(days=n) for n in range(120)]
    baseline_counts = {
        day: (160 - n // 2) * (2 if day.weekday() == 5 else 1)
        for n, day in enumerate(days)
    }
    daily_counts = {
        day: 3 if day in outage_days else baseline_counts[day] + rng.randint(-3, 3)
        for day in days
    }
    daily_counts[date(2007, 4, 30)] = 9000
    payments_df = create_dataframe(
        spark,
        [payment(1, time=str(day)) for day in days for _ in range(daily_counts[day])],
        PAYMENT,
    )

    result = collect_sorted_rows(
        check_daily_volume(payments_df, "payment_date", MAY_DATES[0], MAY_DATES[-1])
    )
    assert [day for day, _, _, is_low_volume in result if is_low_volume] == [
        date(2007, 5, 8)
    ]
    assert [row[2] for row in result] == pytest.approx(
        [baseline_counts[day] for day in MAY_DATES], rel=0.03
    )
    result_without_may = collect_sorted_rows(
        check_daily_volume(
            payments_df.filter("month(payment_date) < 5"),
            "payment_date",
            MAY_DATES[0],
            MAY_DATES[-1],
        )
    )
    assert [row[2] for row in result_without_may] == pytest.approx(
        [row[2] for row in result]
    )
