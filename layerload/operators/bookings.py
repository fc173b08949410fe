"""Clean hotel bookings and enrich them with client and hotel attributes."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerload.functions.dates import DEFAULT_FORMATS, parse_date
from layerload.functions.evaluation import evaluate_once
from layerload.functions.times import month_of
from layerload.functions.values import (
    convert_amount,
    convert_currency_code,
    null_if_missing,
)
from layerload.operators.joins import FIRST_OF_KEY, lookup_join
from layerload.operators.sizing import repartition_small_input
from layerload.schema import quoted


@dataclass(frozen=True)
class BookingRules:
    """Configuration for cleaning bookings.

    ``rates`` maps each currency code to the value of one unit in ``currency``, ``missing`` lists the strings treated
    as null, and ``dropped`` lists the input columns to exclude from the records.
    """

    date_formats: Sequence[str] = DEFAULT_FORMATS
    rates: Mapping[str, float] = field(default_factory=lambda: {"EUR": 0.8})
    currency: str = "GBP"
    missing: Collection[str] = ("", "NA")
    dropped: Sequence[str] = ("address",)


DEFAULT_RULES = BookingRules()


@dataclass(frozen=True)
class BookingInputs:
    """The three inputs of the booking job. None has a primary key, and any value may be missing."""

    bookings: DataFrame
    clients: DataFrame
    hotels: DataFrame


def normalize_nulls(df: DataFrame, rules: BookingRules = DEFAULT_RULES) -> DataFrame:
    """Replace missing-value placeholders with null in every column."""
    return df.select(
        *(
            null_if_missing(F.col(quoted(name)), dtype, rules.missing).alias(name)
            for name, dtype in df.dtypes
        )
    )


def with_converted_costs(
    bookings_df: DataFrame, rules: BookingRules = DEFAULT_RULES
) -> DataFrame:
    """Convert costs in currencies that have an exchange rate. Codes must match exactly; other rows are unchanged."""
    cost = F.col("booking_cost")
    currency = F.col("currency")
    return bookings_df.withColumns(
        {
            "booking_cost": convert_amount(cost, currency, rules.rates),
            "currency": convert_currency_code(currency, rules.rates, rules.currency),
        }
    )


def _clean_bookings(inputs: BookingInputs, rules: BookingRules) -> DataFrame:
    return with_converted_costs(
        normalize_nulls(repartition_small_input(inputs.bookings), rules), rules
    )


def with_booking_day(
    bookings_df: DataFrame, rules: BookingRules = DEFAULT_RULES
) -> DataFrame:
    """Add the parsed ``booking_day`` and ``readable``, which is false only for a non-null date that matches no format.

    Date parsing is the expensive cleaning step, so keep it out of the joins' hot-key detection, which would recompute it.
    """
    parsed_df = bookings_df.withColumn(
        "booking_day",
        evaluate_once(parse_date(F.col("booking_date"), rules.date_formats)),
    )
    return parsed_df.withColumn(
        "readable", F.isnull("booking_date") | F.isnotnull("booking_day")
    )


def _clean_clients(inputs: BookingInputs, rules: BookingRules) -> DataFrame:
    return normalize_nulls(inputs.clients, rules).withColumnsRenamed(
        {"name": "client_name", "type": "client_type"}
    )


def _clean_hotels(inputs: BookingInputs, rules: BookingRules) -> DataFrame:
    return normalize_nulls(inputs.hotels, rules).withColumnsRenamed(
        {"name": "hotel_name"}
    )


def _prepare_inputs(inputs: BookingInputs, rules: BookingRules) -> list[DataFrame]:
    """Return cleaned bookings, clients and hotels without the ``rules.dropped`` columns.

    The column names are validated because Spark's ``drop`` would silently ignore a misspelt one.
    """
    dfs = [
        _clean_bookings(inputs, rules),
        _clean_clients(inputs, rules),
        _clean_hotels(inputs, rules),
    ]
    unknown_cols = set(rules.dropped).difference(*(df.columns for df in dfs))
    if unknown_cols:
        raise ValueError(
            f"no input has the columns that are to be dropped: {sorted(unknown_cols)}"
        )
    return [df.drop(*rules.dropped) for df in dfs]


def build_booking_records(
    inputs: BookingInputs, rules: BookingRules = DEFAULT_RULES
) -> DataFrame:
    """Inner join cleaned bookings to clients and hotels, and add the ``readable`` flag.

    The joins are null-safe, unmatched bookings are dropped and duplicate ids fan out. ``booking_date`` is a
    ``yyyy-MM-dd`` string, or the original string if it cannot be parsed. Extra input columns are passed through.
    """
    bookings_df, clients_df, hotels_df = _prepare_inputs(inputs, rules)
    joined_df = lookup_join(
        lookup_join(bookings_df, clients_df, ["client_id"]), hotels_df, ["hotel_id"]
    )
    date_str = F.coalesce(F.col("booking_day").cast("string"), "booking_date")
    return (
        with_booking_day(joined_df, rules)
        .withColumn("booking_date", date_str)
        .drop("booking_day")
    )


def _with_parsed_booking_date(bookings_df: DataFrame, rules: BookingRules) -> DataFrame:
    return (
        with_booking_day(bookings_df, rules)
        .withColumn("booking_date", F.col("booking_day"))
        .drop("booking_day")
    )


def _with_non_null_client_key(df: DataFrame) -> DataFrame:
    """Encode a null ``client_id`` as 0 plus a ``no_client`` flag.

    Unlike a null-safe join, an equi-join on these two columns allows its shuffle to be reused.
    """
    return df.withColumn("no_client", F.isnull("client_id")).fillna({"client_id": 0})


def build_weighted_bookings(
    inputs: BookingInputs,
    columns: Sequence[str],
    rules: BookingRules = DEFAULT_RULES,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Select ``columns`` from the ``readable`` booking records, with ``copies`` as each row's record count.

    Reports use these weights to avoid join fan-out: an id with a thousand duplicates costs one multiplication rather
    than a thousand rows.

    ``columns`` may include ``booking_month``. If none of them is a client or hotel attribute, a subset can be passed as
    ``group_cols``, so ``count_distinct_keys`` can count distinct clients per group without reshuffling the bookings.
    """

    def get_required_columns(df: DataFrame, *key_cols: str) -> list[str]:
        return [name for name in df.columns if name in key_cols or name in columns]

    def count_dimension_rows(
        dim_df: DataFrame, join_key: str, count_col: str
    ) -> DataFrame:
        return dim_df.groupBy(*get_required_columns(dim_df, join_key)).agg(
            F.count("*").alias(count_col)
        )

    bookings_df = _with_non_null_client_key(_clean_bookings(inputs, rules))
    clients_df = _with_non_null_client_key(
        count_dimension_rows(_clean_clients(inputs, rules), "client_id", "clients")
    )
    hotels_df = count_dimension_rows(_clean_hotels(inputs, rules), "hotel_id", "hotels")
    valid_df = _with_parsed_booking_date(bookings_df, rules).filter("readable")
    with_month_df = valid_df.withColumn(
        "booking_month", month_of(F.col("booking_date"))
    )

    client_key = ["client_id", "no_client"]
    joined_df = with_month_df.select(
        *get_required_columns(with_month_df, *client_key, "hotel_id")
    )
    joined_df = lookup_join(
        joined_df,
        clients_df,
        client_key,
        nulls_match=False,
        keys_from=bookings_df,
        groups=group_cols,
    )
    joined_df = lookup_join(joined_df, hotels_df, ["hotel_id"], keys_from=bookings_df)
    records_df = joined_df.withColumn(
        "client_id", F.when(~F.col("no_client"), F.col("client_id"))
    )
    weight = (F.col("clients") * F.col("hotels")).alias("copies")
    return records_df.select(*columns, weight, *([FIRST_OF_KEY] if group_cols else []))


def _join_unique_match(
    bookings_df: DataFrame, dim_df: DataFrame, join_key: str, status_col: str
) -> DataFrame:
    """Left join dimension attributes for keys whose rows are all identical, with the match status in ``status_col``."""
    attributes = F.struct(*(name for name in dim_df.columns if name != join_key))
    min_max_df = (
        dim_df.dropna(subset=[join_key])
        .groupBy(join_key)
        .agg(F.min(attributes).alias("lowest"), F.max(attributes).alias("highest"))
    )
    is_consistent = F.col("lowest") == F.col("highest")
    deduped_df = min_max_df.select(
        join_key,
        F.when(is_consistent, F.col("lowest")).alias("row"),
        F.when(is_consistent, "matched").otherwise("conflict").alias(status_col),
    )
    joined_df = lookup_join(
        bookings_df,
        deduped_df.select(join_key, "row.*", status_col),
        [join_key],
        "left",
        nulls_match=False,
    )
    return joined_df.fillna({status_col: "unknown"})


def enrich_one_to_one(
    inputs: BookingInputs, rules: BookingRules = DEFAULT_RULES
) -> DataFrame:
    """Return exactly one cleaned row per booking, with ``client_match`` and ``hotel_match`` statuses.

    A status is ``unknown`` if the id is null or absent from the dimension, ``conflict`` if its dimension rows differ,
    and ``matched`` otherwise. Dimension attributes are populated only when the status is ``matched``.
    """
    bookings_df, clients_df, hotels_df = _prepare_inputs(inputs, rules)
    with_client_df = _join_unique_match(
        bookings_df, clients_df, "client_id", "client_match"
    )
    enriched_df = _join_unique_match(
        with_client_df, hotels_df, "hotel_id", "hotel_match"
    )
    status_cols = ["client_match", "hotel_match"]
    data_cols = [
        quoted(name) for name in enriched_df.columns if name not in status_cols
    ]
    return _with_parsed_booking_date(enriched_df, rules).select(
        *data_cols, *status_cols
    )
