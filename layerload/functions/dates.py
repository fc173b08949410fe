"""Parse date strings using an ordered list of formats."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_FIRST = "M/d/yyyy"
DAY_FIRST = "d/M/yyyy"
DEFAULT_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", MONTH_FIRST, DAY_FIRST)

_FIELDS = {
    "yyyy": "(?<y>(?!0000)[0-9]{4})",
    "MM": "(?<M>[0-9]{2})",
    "M": "(?<M>[0-9]{1,2})",
    "dd": "(?<d>[0-9]{2})",
    "d": "(?<d>[0-9]{1,2})",
}


def _tokenize_format(date_format: str) -> list[str]:
    tokens = [
        match.group() for match in re.finditer(r"([A-Za-z])\1*|[^A-Za-z]+", date_format)
    ]
    fields = [token for token in tokens if token.isascii() and token.isalpha()]
    if sorted(field[0] for field in fields) != ["M", "d", "y"] or not set(
        fields
    ) <= set(_FIELDS):
        raise ValueError(
            f"a date format needs one each of yyyy, M or MM, and d or dd: {date_format!r}"
        )
    return tokens


def _reorder_to_ymd(text: Column, tokens: Sequence[str], pattern: str) -> Column:
    """Reorder a matching string to year-month-day. Splitting on a uniform separator is much faster than a regex."""
    if len(tokens) != 5 or tokens[1] != tokens[3]:
        return F.regexp_replace(text, pattern, "${y}-${M}-${d}")
    order = [token[0] for token in tokens[::2]]
    separator = tokens[1]
    if order == ["y", "M", "d"] and separator == "-":
        return text
    trimmed = F.trim(text)
    middle = F.substring_index(F.substring_index(trimmed, separator, 2), separator, -1)
    parts = (
        F.substring_index(trimmed, separator, 1),
        middle,
        F.substring_index(trimmed, separator, -1),
    )
    return F.concat_ws("-", *(parts[order.index(field)] for field in "yMd"))


def parse_date_with_format(text: Column, date_format: str) -> Column:
    """Parse a date in one format, ignoring surrounding spaces. Return null unless it fully matches and is valid.

    The format is not passed to Spark's parser, which throws and catches an exception for every value that does not
    match. With several candidate formats, most attempts do not match.
    """
    tokens = _tokenize_format(date_format)
    pattern = (
        r"\A *+"
        + "".join(_FIELDS.get(token) or re.escape(token) for token in tokens)
        + r" *+\z"
    )
    return F.when(
        text.rlike(pattern), F.try_to_date(_reorder_to_ymd(text, tokens, pattern))
    )


def parse_date(text: Column, formats: Sequence[str] = DEFAULT_FORMATS) -> Column:
    """Parse a date using the first matching format, or return null if none matches."""
    return F.coalesce(
        *(parse_date_with_format(text, date_format) for date_format in formats)
    )


def detect_date_format(
    text: Column, formats: Sequence[str] = DEFAULT_FORMATS
) -> Column:
    """Return the format that ``parse_date`` uses for a string."""
    return F.coalesce(
        *(F.when(parse_date_with_format(text, fmt).isNotNull(), fmt) for fmt in formats)
    )
