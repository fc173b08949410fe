"""Tests for date parsing with explicit and inferred formats."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from layerload.functions.dates import parse_date
from layerload.functions.times import TimeWindow, month_starts
from layerload.operators.date_reading import infer_dates
from layerload.queries.bookings import (
    guess_booking_date_format,
    normalize_booking_dates,
)
from layerload.schema import ColumnSpec, TableSpec
from tests.helpers import at, create_dataframe, collect_sorted_rows

TEXT_SPEC = TableSpec((ColumnSpec("text", "string"),))
SAMPLE_DATES = [date(2019, 12, 1) + timedelta(days=11 * n) for n in range(100)]


def collect_date_guesses(spark, texts) -> dict:
    guesses_df = infer_dates(
        create_dataframe(spark, [(text,) for text in texts], TEXT_SPEC), "text"
    )
    return {row.date_text: row for row in guesses_df.collect()}


def test_parse_date_supports_arbitrary_separators(spark):
    formats = ["d.M.yyyy", "yyyyMMdd", "M/d, yyyy", "d M yyyy"]
    texts = [
        "3.4.2021",
        " 20210403",
        "4/3, 2021 ",
        " 3 4 2021 ",
        "3x4x2021",
        "31.4.2021",
    ]
    parsed_dates = dict(
        collect_sorted_rows(
            create_dataframe(spark, [(t,) for t in texts], TEXT_SPEC).select(
                "text", parse_date(F.col("text"), formats)
            )
        )
    )
    assert [parsed_dates[text] for text in texts] == [date(2021, 4, 3)] * 4 + [None] * 2


@pytest.mark.parametrize(
    "date_format", ["yyyy-MM", "yy-MM-dd", "yyyy-MM-dd HH", "yyyy-mm-dd"]
)
def test_parse_date_rejects_unsupported_formats(spark, date_format):
    with pytest.raises(ValueError, match="date format"):
        parse_date(F.lit(""), [date_format])


def test_month_ranges_cross_year_boundary():
    assert TimeWindow.month(2006, 12) == TimeWindow(at("2006-12-01"), at("2007-01-01"))
    assert month_starts(date(2006, 12, 31), date(2007, 1, 1)) == [
        date(2006, 12, 1),
        date(2007, 1, 1),
    ]


@pytest.mark.parametrize(
    "spellings",
    [
        [
            "%d/%m/%Y",
            "%m.%d.%Y",
            "%Y-%m-%d",
            "%d %B %Y",
            "%b %d, %Y",
            "%Y%m%d",
            "%d-%b-%y",
            "%a, %d %b %Y 10:30",
        ],
        [
            "%m/%d/%Y",
            "%d.%m.%Y",
            "%Y-%d-%m",
            "%Y/%m/%dT23:59:59",
            "on %m-%d-%Y (unsure)",
            "%B %dth, %Y",
            "%m/%d/%y",
        ],
    ],
)
def test_infer_dates_parses_mixed_formats(spark, spellings):
    expected = {
        day.strftime(date_format): day
        for date_format in spellings
        for day in SAMPLE_DATES
    }
    assert {
        text: guess.parsed_date
        for text, guess in collect_date_guesses(spark, expected).items()
    } == expected


def test_infer_dates_reports_format_and_confidence(spark):
    texts = (
        ["25/1/2020"] * 74
        + ["1/25/2020"] * 24
        + ["1/2/2020", "2/2/2020", "1.2.2020", "soon", "30/2/2020"]
    )
    guesses = collect_date_guesses(
        spark, texts + ["2020-01-25"] * 99 + ["2020-25-01", None]
    )
    actual = {text: tuple(guess)[1:4] for text, guess in guesses.items()}
    assert actual["1/2/2020"] == ("d/M/yyyy", date(2020, 2, 1), 0.75)
    assert actual["1/25/2020"] == ("M/d/yyyy", date(2020, 1, 25), 25 / 99)
    assert actual["2/2/2020"] == ("d/M/yyyy", date(2020, 2, 2), 1.0)
    assert actual["1.2.2020"] == ("M.d.yyyy", date(2020, 1, 2), 0.5)
    assert actual["2020-25-01"] == ("yyyy-d-M", date(2020, 1, 25), 2 / 101)
    assert actual["soon"] == actual["30/2/2020"] == (None, None, None)


def test_infer_dates_uses_per_hotel_format_with_global_fallback(spark):
    expected = {(1, f"{day:%d/%m/%Y}"): day for day in SAMPLE_DATES} | {
        (2, f"{day:%m/%d/%Y}"): day for day in SAMPLE_DATES[:20]
    }
    expected |= {(hotel, "03/04/2021"): date(2021, 4, 3) for hotel in (3, None)}
    dates_df = create_dataframe(
        spark, expected, TableSpec((ColumnSpec("hotel", "int"), *TEXT_SPEC.columns))
    )
    assert {
        row[:2]: row.parsed_date
        for row in infer_dates(dates_df, "text", by=["hotel"]).collect()
    } == expected


def test_nearly_all_partner_booking_dates_are_parsed(spark, larger_sample_dir):
    guesses = guess_booking_date_format(
        spark, larger_sample_dir, "partner_booking"
    ).collect()
    assert sum(row.bookings for row in guesses if row.parsed_date) > 0.97 * sum(
        row.bookings for row in guesses
    )


def test_inference_matches_explicit_formats_for_unambiguous_dates(
    spark, larger_sample_dir
):
    expected = {
        row.date_text: row
        for row in normalize_booking_dates(spark, larger_sample_dir).collect()
    }
    unambiguous_texts = {
        text for text, row in expected.items() if row.parsed_date and not row.ambiguous
    }
    booking_counts = Counter()
    for guess in guess_booking_date_format(spark, larger_sample_dir).collect():
        booking_counts[guess.date_text] += guess.bookings
        assert (
            guess.date_text not in unambiguous_texts
            or guess.parsed_date == expected[guess.date_text].parsed_date
        )
    assert unambiguous_texts and booking_counts == {
        text: row.bookings for text, row in expected.items()
    }
