"""Parse mixed-format date columns using explicit formats, per-group conventions or format inference."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerload.functions.conversion import parse_text
from layerload.functions.dates import (
    DAY_FIRST,
    DEFAULT_FORMATS,
    MONTH_FIRST,
    parse_date_with_format,
    detect_date_format,
    parse_date,
)
from layerload.functions.evaluation import evaluate_once
from layerload.operators.joins import lookup_join
from layerload.operators.sizing import materialize_for_stats


def _count_distinct_date_strings(
    df: DataFrame, date_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per distinct date string. Dates repeat heavily, so this avoids parsing the same string many times."""
    return (
        df.dropna(subset=[date_col])
        .groupBy(*by, F.col(date_col).alias("date_text"))
        .agg(F.count("*").alias("rows"))
    )


def profile_date_strings(
    df: DataFrame, date_col: str, formats: Sequence[str] = DEFAULT_FORMATS
) -> DataFrame:
    """Return each distinct date string with its parsed date, format, ``ambiguous`` flag and row count."""
    date_str = F.col("date_text")
    is_ambiguous = parse_date_with_format(
        date_str, MONTH_FIRST
    ) != parse_date_with_format(date_str, DAY_FIRST)
    return _count_distinct_date_strings(df, date_col).select(
        "date_text",
        parse_date(date_str, formats).alias("parsed_date"),
        detect_date_format(date_str, formats).alias("date_format"),
        F.coalesce(is_ambiguous, F.lit(False)).alias("ambiguous"),
        "rows",
    )


def resolve_ambiguous_dates(df: DataFrame, date_col: str, group_col: str) -> DataFrame:
    """Return rows with an ambiguous date, adding ``day_first`` and ``resolved_date`` by majority vote in their group.

    A date that parses in only one field order is a vote for that order. Ties, groups without votes and null groups
    default to month first.
    """
    date_str = F.col(date_col)
    as_month_first = F.col("as_month_first")
    as_day_first = F.col("as_day_first")
    candidates = F.struct(
        parse_date_with_format(date_str, MONTH_FIRST).alias("as_month_first"),
        parse_date_with_format(date_str, DAY_FIRST).alias("as_day_first"),
    )
    parsed_df = df.filter(date_str.contains("/")).select(
        "*", F.inline(F.array(candidates))
    )
    vote = as_day_first.isNotNull().cast("int") - as_month_first.isNotNull().cast("int")
    day_first_groups_df = (
        parsed_df.dropna(subset=[group_col])
        .groupBy(group_col)
        .agg((F.sum(vote) > 0).alias("day_first"))
        .filter("day_first")
    )
    ambiguous_df = parsed_df.filter(as_month_first != as_day_first)
    joined_df = lookup_join(
        ambiguous_df,
        materialize_for_stats(day_first_groups_df),
        [group_col],
        "left",
        nulls_match=False,
    ).fillna({"day_first": False})
    resolved_date = F.when(F.col("day_first"), as_day_first).otherwise(as_month_first)
    return joined_df.select(
        *df.columns, "day_first", resolved_date.alias("resolved_date")
    )


_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
_PART = (
    rf"([0-9]{{4}}|[0-9]{{1,2}}|(?:{'|'.join(_MONTHS)})[a-z]{{0,6}})(?:st|nd|rd|th)?"
)
_SEPARATOR = r"([-/.,年月] ?| of | |(?<=[0-9])(?=[a-z])|(?<=[a-z])(?=[0-9]))"
_SEPARATED = (
    rf"(?i)(?<![0-9a-z]){_PART}{_SEPARATOR}{_PART}{_SEPARATOR}{_PART}(?![0-9:])"
)
_COMPACT_YEAR_FIRST = (
    r"(?<![0-9])((?:19|20)[0-9]{2})()(0[1-9]|1[0-2])()([0-9]{2})(?![0-9])"
)
_COMPACT_YEAR_LAST = r"(?<![0-9])([0-9]{2})()([0-9]{2})()((?:19|20)[0-9]{2})(?![0-9])"

# Supported date field orders. Earlier entries take precedence when votes are tied.
_ORDERS = ("Mdy", "dMy", "yMd", "ydM")
_TWO_DIGIT_YEAR_PIVOT = 1969


def _extract_date_tokens(date_str: Column) -> Column:
    """Extract the first date-like substring as an array of [part, separator, part, separator, part]."""
    matches = [
        F.when(
            date_str.rlike(pattern),
            F.array(
                *(F.regexp_extract(date_str, pattern, group) for group in range(1, 6))
            ),
        )
        for pattern in (_SEPARATED, _COMPACT_YEAR_FIRST, _COMPACT_YEAR_LAST)
    ]
    return F.coalesce(*matches)


def _interpret_date_part(part: Column) -> Column:
    """Return a struct of the part's value as a year, month and day (null where not applicable), plus its shape."""
    number = parse_text(part, "int")
    length = F.length(part)
    day_or_month = F.when(length <= 2, number)
    month_from_name = F.nullif(
        F.array_position(F.lit(list(_MONTHS)), F.lower(F.substring(part, 1, 3))),
        F.lit(0),
    )
    two_digit_year = (
        F.pmod(number - _TWO_DIGIT_YEAR_PIVOT, F.lit(100)) + _TWO_DIGIT_YEAR_PIVOT
    )
    return F.struct(
        F.when((length == 4) & (number > 0), number)
        .when(length == 2, two_digit_year)
        .alias("y"),
        F.coalesce(day_or_month, month_from_name).alias("M"),
        day_or_month.alias("d"),
        F.when(number.isNull(), "MMM")
        .when(length == 4, "yyyy")
        .otherwise("#")
        .alias("shape"),
    )


def _join_date_parts(parts: Sequence[Column]) -> Column:
    return F.concat(
        parts[0], F.col("pieces")[1], parts[1], F.col("pieces")[3], parts[2]
    )


def _with_candidate_dates(date_strings_df: DataFrame) -> DataFrame:
    """Add each string's ``layout`` and its candidate ``days`` and ``formats``, one per field order."""
    parts = [F.col(f"part{position}") for position in range(3)]

    def parse_with_order(order: str) -> Column:
        year, month, day = (
            parts[order.index(field)][field].cast("string") for field in "yMd"
        )
        return F.try_to_date(
            F.concat(F.lpad(year, 4, "0"), F.lit("-"), month, F.lit("-"), day)
        )

    def build_format(order: str) -> Column:
        symbols = ["yy" if field == "y" else field for field in order]
        return _join_date_parts(
            [
                F.replace(part["shape"], F.lit("#"), F.lit(symbol))
                for part, symbol in zip(parts, symbols)
            ]
        )

    return (
        date_strings_df.withColumn(
            "pieces", evaluate_once(_extract_date_tokens(F.col("date_text")))
        )
        .withColumn(
            "parts", evaluate_once(F.transform(F.col("pieces"), _interpret_date_part))
        )
        .withColumns(
            {f"part{position}": F.col("parts")[2 * position] for position in range(3)}
        )
        .select(
            *date_strings_df.columns,
            _join_date_parts([part["shape"] for part in parts]).alias("layout"),
            F.array(*map(parse_with_order, _ORDERS)).alias("days"),
            F.array(*map(build_format, _ORDERS)).alias("formats"),
        )
    )


def _with_votes(
    candidates_df: DataFrame,
    reference_df: DataFrame,
    by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add vote counts per field order: the number of rows in each string's group that parse in that order only."""
    candidate_dates = F.col("days")
    vote_counts = [
        F.sum(F.when(candidate_dates[i].isNotNull(), F.col("rows")).otherwise(0))
        for i in range(len(_ORDERS))
    ]
    votes_df = (
        reference_df.filter(F.size(F.array_compact(candidate_dates)) == 1)
        .groupBy(*by)
        .agg(F.array(*vote_counts).alias(output_col))
    )
    joined_df = lookup_join(
        candidates_df, materialize_for_stats(votes_df), by, "left", nulls_match=False
    )
    return joined_df.withColumn(
        output_col, F.coalesce(output_col, F.lit([0] * len(_ORDERS)))
    )


def infer_dates(df: DataFrame, date_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Infer the format of each distinct date string in each ``by`` group and parse it.

    Votes are pooled across strings with the same layout, such as two short numbers and a year separated by slashes:
    a row that parses in only one field order votes for that order. Each string takes the valid order with the most
    votes in its own group, with ties broken by global votes. ``confidence`` is the share of votes that yield the same
    date, so a string that is valid only in a rare order is parsed with low confidence. Month names, two-digit years,
    dates without separators and surrounding text are supported.
    """
    candidates_df = materialize_for_stats(
        _with_candidate_dates(_count_distinct_date_strings(df, date_col, by))
    )
    with_votes_df = _with_votes(
        _with_votes(candidates_df, candidates_df, ["layout"], "all_votes"),
        candidates_df,
        [*by, "layout"],
        "own_votes",
    )

    def build_candidate(date: Column, index: Column) -> Column:
        votes = (F.col(name)[index].alias(name) for name in ("own_votes", "all_votes"))
        return F.struct(
            *votes,
            (-index).alias("priority"),
            date.alias("day"),
            F.col("formats")[index].alias("format"),
        )

    def sum_votes(votes: Column) -> Column:
        return F.aggregate(votes, F.lit(0.0), lambda acc, x: acc + x)

    candidates = F.col("options")
    best = F.array_max("options")
    matching_candidates = F.filter(
        candidates, lambda candidate: candidate["day"] == best["day"]
    )
    group_share, global_share = (
        (sum_votes(matching_candidates[name]) + F.size(matching_candidates))
        / (sum_votes(F.col(name)) + F.size(candidates))
        for name in ("own_votes", "all_votes")
    )
    valid_candidates = F.filter(
        F.transform("days", build_candidate),
        lambda candidate: candidate["day"].isNotNull(),
    )
    return with_votes_df.withColumn("options", valid_candidates).select(
        *by,
        "date_text",
        best["format"].alias("guessed_format"),
        best["day"].alias("parsed_date"),
        F.when(best["own_votes"] > 0, group_share)
        .when(best.isNotNull(), global_share)
        .alias("confidence"),
        "rows",
    )
