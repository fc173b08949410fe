"""Aggregate reports on booking records, and audits of the changes that ingestion silently makes to its input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerload.functions.values import (
    convert_amount,
    convert_currency_code,
    finite_or_null,
    has_rate,
)
from layerload.model import BOOKING_RECORD_EXPECTED_COLUMNS
from layerload.operators.bookings import (
    DEFAULT_RULES,
    BookingInputs,
    BookingRules,
    build_weighted_bookings,
    normalize_nulls,
)
from layerload.operators.constraints import count_nulls
from layerload.operators.joins import count_distinct_keys, lookup_join


def _total_cost() -> Column:
    return F.sum(finite_or_null(F.col("booking_cost")) * F.col("copies"))


def hotel_month_revenue(
    inputs: BookingInputs, rules: BookingRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate record counts, distinct clients and finite costs by hotel, month and currency.

    Costs are never summed across currencies.
    """
    group_cols = ["hotel_id", "booking_month", "currency"]
    records_df = build_weighted_bookings(
        inputs, [*group_cols, "client_id", "booking_cost"], rules, group_cols
    )
    finite_cost_count = F.sum(
        F.when(finite_or_null(F.col("booking_cost")).isNotNull(), F.col("copies"))
    )
    return records_df.groupBy(*group_cols).agg(
        F.sum("copies").alias("records"),
        count_distinct_keys("client_id").alias("distinct_clients"),
        _total_cost().alias("total_cost"),
        (_total_cost() / finite_cost_count).alias("average_cost"),
    )


def segment_totals(
    inputs: BookingInputs, rules: BookingRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate record counts and costs in the base currency by client type and room type, by each alone, and overall.

    ``level`` distinguishes a subtotal from a group with a null key. Subtotals are rolled up from the finest grain, so
    each booking is aggregated only once.
    """
    columns = ["client_type", "room_type", "booking_cost", "currency"]
    records_df = build_weighted_bookings(inputs, columns, rules).filter(
        F.col("currency") == rules.currency
    )
    segments_df = records_df.groupBy("client_type", "room_type").agg(
        F.sum("copies").alias("n"), _total_cost().alias("cost")
    )
    agg_exprs = [
        F.coalesce(F.sum("n"), F.lit(0)).alias("records"),
        F.sum("cost").alias("total"),
    ]
    level = (
        F.when(F.grouping("room_type") == 1, "client_type").when(
            F.grouping("client_type") == 1, "room_type"
        )
    ).otherwise("both")
    grouping_sets = [["client_type", "room_type"], ["client_type"], ["room_type"]]
    grouped_df = segments_df.groupingSets(
        grouping_sets, "client_type", "room_type"
    ).agg(level.alias("level"), *agg_exprs)
    # Unlike an empty grouping set, a global aggregate returns a row even for empty input.
    grand_total_df = segments_df.agg(F.lit("total").alias("level"), *agg_exprs)
    totals_df = grouped_df.unionByName(grand_total_df, allowMissingColumns=True)
    return totals_df.select("level", "client_type", "room_type", "records", "total")


def count_record_nulls(
    inputs: BookingInputs, rules: BookingRules = DEFAULT_RULES
) -> DataFrame:
    """Count nulls in each booking record column that is expected to be non-null."""
    records_df = build_weighted_bookings(inputs, BOOKING_RECORD_EXPECTED_COLUMNS, rules)
    return count_nulls(
        records_df, BOOKING_RECORD_EXPECTED_COLUMNS, weight=F.col("copies")
    )


def audit_currencies(
    bookings_df: DataFrame, rules: BookingRules = DEFAULT_RULES
) -> DataFrame:
    """Report whether each raw currency code is converted, and its sum of finite costs before and after conversion."""
    currency = F.col("currency")
    cost = finite_or_null(F.col("booking_cost"))
    by_currency = normalize_nulls(bookings_df, rules).groupBy("currency")
    return by_currency.agg(
        convert_currency_code(currency, rules.rates, rules.currency).alias(
            "currency_after"
        ),
        has_rate(currency, rules.rates).alias("converted"),
        F.count("*").alias("bookings"),
        F.count(cost).alias("costed_bookings"),
        F.sum(cost).alias("cost_before"),
        convert_amount(F.sum(cost), currency, rules.rates).alias("cost_after"),
    )


def find_unmatched_bookings(inputs: BookingInputs) -> DataFrame:
    """Return the raw bookings dropped by the ingestion joins, flagged with ``client_missing`` and ``hotel_missing``."""
    flagged_df = inputs.bookings
    for dim_name, dim_df in (("client", inputs.clients), ("hotel", inputs.hotels)):
        join_key = f"{dim_name}_id"
        flag_col = f"{dim_name}_missing"
        dim_keys_df = (
            dim_df.select(join_key).distinct().withColumn(flag_col, F.lit(False))
        )
        flagged_df = lookup_join(flagged_df, dim_keys_df, [join_key], "left").fillna(
            {flag_col: True}
        )
    return flagged_df.filter(F.col("client_missing") | F.col("hotel_missing"))


def _dimension_fanout(
    bookings_df: DataFrame, dim_df: DataFrame, join_key: str, dim_name: str
) -> DataFrame:
    distinct_rows_df = dim_df.groupBy(*dim_df.columns).agg(F.count("*").alias("copies"))
    key_counts_df = distinct_rows_df.groupBy(join_key).agg(
        F.sum("copies").alias("listed_rows"), F.count("*").alias("distinct_rows")
    )
    duplicate_keys_df = key_counts_df.filter(
        F.col("listed_rows") > 1
    ).withColumnRenamed(join_key, "key_value")
    booking_counts_df = bookings_df.groupBy(join_key).agg(
        F.count("*").alias("bookings")
    )
    joined_df = duplicate_keys_df.join(
        booking_counts_df, F.col("key_value").eqNullSafe(F.col(join_key)), "left"
    ).fillna({"bookings": 0})
    return joined_df.select(
        F.lit(dim_name).alias("dimension"),
        "key_value",
        "listed_rows",
        "distinct_rows",
        "bookings",
        (F.col("bookings") * (F.col("listed_rows") - 1)).alias("extra_rows"),
    )


def audit_join_fanout(inputs: BookingInputs) -> DataFrame:
    """Report duplicate client and hotel ids and the number of extra records each one produces.

    Both sides are aggregated by id before the join, so the audit itself does not fan out.
    """
    client_fanout_df = _dimension_fanout(
        inputs.bookings, inputs.clients, "client_id", "booking_client"
    )
    return client_fanout_df.union(
        _dimension_fanout(inputs.bookings, inputs.hotels, "hotel_id", "hotel")
    )
