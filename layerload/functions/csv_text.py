"""Strict RFC 4180 handling of individual CSV records.

Spark's CSV reader silently repairs malformed quoting. A load that must reject such records needs to detect them, and
to distinguish an unquoted empty field (null) from ``""`` (an empty string).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted with inner quotes doubled, or contains no comma, quote or line break. Possessive
# quantifiers keep matching time linear and stack depth constant, regardless of field length.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"\r\n]*+)'
_PLAIN_FIELD = r'[^,"\r\n]++'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_NEXT_FIELD = rf"\G({_FIELD}),"


def has_line_break(text: Column) -> Column:
    return text.contains("\n") | text.contains("\r")


def is_well_formed(record: Column) -> Column:
    return record.rlike(_RECORD)


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).when(field != "", field)


def is_plain(record: Column, patterns: Sequence[str | None]) -> Column:
    """Check that a record has one unquoted, non-empty field per entry in ``patterns``, matching any given pattern."""
    return record.rlike(
        r"\A"
        + ",".join(f"(?:{pattern or _PLAIN_FIELD})" for pattern in patterns)
        + r"\z"
    )


def split_record(record: Column, num_fields: int, plain: Column) -> Column:
    """Split a record into values, or return null unless it has ``num_fields`` fields. Unquoted empty fields are null.

    Most records are ``plain`` (see ``is_plain``) and take a fast path that simply splits on commas.
    """
    has_all_fields = record.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{num_fields - 1}}}+\z")
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_NEXT_FIELD), 1
    )
    return F.when(plain, F.split(record, ",")).when(
        has_all_fields, F.transform(raw_fields, _unquote)
    )


def quote(text: Column) -> Column:
    """Format a string as a quoted CSV field."""
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
