"""Approximate checks for very large tables, plus small models for booking cost and daily payment volume."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerload.functions.dates import parse_date
from layerload.functions.evaluation import evaluate_once
from layerload.functions.times import month_of
from layerload.functions.values import finite_or_null, null_if_missing
from layerload.model import PAYMENT
from layerload.operators import sketches
from layerload.operators.bookings import DEFAULT_RULES, with_converted_costs
from layerload.operators.cost_model import CostModel
from layerload.operators.key_summary import KeySummary
from layerload.operators.volume_model import check_daily_volume
from layerload.queries.workspace import table
from layerload.session import create_scratch_folder


def _read_bookings_in_gbp(spark: SparkSession, data_dir: str) -> DataFrame:
    bookings_df = table(spark, data_dir, "booking")
    return with_converted_costs(
        bookings_df.filter(
            F.col("currency").isin(DEFAULT_RULES.currency, *DEFAULT_RULES.rates)
        )
    )


def approx_monthly_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct payment, customer and rental counts in the extracts, per month and overall."""
    extracts_df = table(spark, data_dir, "payment_extract").withColumn(
        "month_start", month_of(F.col("payment_date"))
    )
    columns_by_alias = {
        "payments": "payment_id",
        "customers": "customer_id",
        "rentals": "rental_id",
    }
    return sketches.estimate_distinct_counts(
        extracts_df, "month_start", columns_by_alias, rows="extract_rows"
    )


def approx_booking_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hotel's median and upper cost quantiles in GBP to expose misplaced decimal points."""
    costs_df = _read_bookings_in_gbp(spark, data_dir).select(
        "hotel_id", finite_or_null(F.col("booking_cost")).alias("cost")
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return sketches.estimate_quantiles(
        costs_df.dropna(), "hotel_id", "cost", quantiles, rows="bookings"
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot customer, client and hotel keys: every key with at least 1% of the rows, and none below 0.5%."""
    key_columns = (
        ("payment", "customer_id"),
        ("booking", "client_id"),
        ("booking", "hotel_id"),
    )
    key_dfs = {
        f"{name}.{column}": table(spark, data_dir, name).select(column)
        for name, column in key_columns
    }
    return sketches.find_frequent_values(key_dfs, min_share=0.0075)


def approx_key_splits(spark: SparkSession, data_dir: str, parts: int = 32) -> DataFrame:
    """Estimate the ID boundaries that range-partition payments into extracts of nearly equal size."""
    return sketches.estimate_key_splits(
        table(spark, data_dir, "payment"), "payment_id", parts
    )


def approx_new_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of the fact table's keys and use only that summary to identify definitely new payments."""
    summary = KeySummary.build(
        table(spark, data_dir, "stage_payment"),
        PAYMENT.key,
        create_scratch_folder(spark),
    )
    return summary.screen(table(spark, data_dir, "payment").select(*PAYMENT.key))


def learn_booking_cost(
    spark: SparkSession, data_dir: str, test_from: date = date(2022, 7, 1)
) -> DataFrame:
    """Train on bookings before ``test_from``, then predict holdout (``test``) and missing (``fill``) costs in GBP.

    Zero, negative and infinite costs are not valid prices, so they are excluded from training and testing.
    """
    date_col = F.col("booking_date")
    cost_col = F.col("cost_gbp")
    bookings_df = _read_bookings_in_gbp(spark, data_dir).select(
        "client_id",
        "hotel_id",
        "room_type",
        evaluate_once(parse_date(date_col)).alias("booking_date"),
        null_if_missing(F.col("booking_cost"), "double", ()).alias("cost_gbp"),
    )
    model = CostModel.fit(
        bookings_df.filter(date_col < test_from),
        "cost_gbp",
        create_scratch_folder(spark),
    )
    role_col = F.when(cost_col.isNull(), "fill").otherwise("test").alias("role")
    is_holdout = (date_col >= test_from) & (finite_or_null(cost_col) > 0)
    scoring_df = bookings_df.filter(
        is_holdout | (date_col.isNotNull() & cost_col.isNull())
    )
    return model.predict(
        scoring_df.select(
            "client_id", "hotel_id", "room_type", date_col, role_col, cost_col
        ),
        "predicted_gbp",
    )


def learn_daily_volume(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2007, 5, 1),
    last_day: date = date(2007, 5, 31),
) -> DataFrame:
    """Forecast a period's daily payment counts from prior history and flag days with abnormally low volume."""
    volume_df = check_daily_volume(
        table(spark, data_dir, "payment"), "payment_date", first_day, last_day
    )
    return volume_df.withColumnRenamed("day", "payment_day")
