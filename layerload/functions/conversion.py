"""Strict casting of values to declared types.

Spark's casts are too lenient for a validated load: they accept ``2020`` as a timestamp and ``1e3`` as a decimal.
Strings are therefore validated against the type's pattern before being cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from layerload.schema import ColumnSpec

MISSING = "missing"
BAD_SYNTAX = "bad_syntax"
OUT_OF_RANGE = "out_of_range"
TOO_LONG = "too_long"

_INTEGER = r"[+-]?[0-9]++"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NOT_FINITE = r"(?i:[+-]?inf(?:inity)?|nan)"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP = _DATE + r"(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)?"

_NUMERIC_PATTERNS = {
    "tinyint": _INTEGER,
    "smallint": _INTEGER,
    "int": _INTEGER,
    "bigint": _INTEGER,
    "decimal": _INTEGER + r"(?:\.[0-9]++)?",
    "float": f"{_NUMBER}|{_NOT_FINITE}",
    "double": f"{_NUMBER}|{_NOT_FINITE}",
}
_TYPE_PATTERNS = {**_NUMERIC_PATTERNS, "date": _DATE, "timestamp_ntz": _TIMESTAMP}


def _base_type(stored_type: str) -> str:
    return stored_type.partition("(")[0]


def syntax_of(stored_type: str) -> str | None:
    """Return the regex a string must match to be parsed as this type, or None if the type has no pattern."""
    return _TYPE_PATTERNS.get(_base_type(stored_type))


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+(?:{pattern}) *+\z")


def is_number(text: Column, allow_non_finite: bool = False) -> Column:
    """Check whether a string is a decimal number with an optional exponent or, if allowed, infinity or NaN."""
    return _matches_pattern(
        text, _TYPE_PATTERNS["double"] if allow_non_finite else _NUMBER
    )


def parse_text(
    text: Column, stored_type: str, prevalidated: Column | None = None
) -> Column:
    """Parse a string as ``stored_type``, ignoring surrounding spaces. Invalid values become null.

    Decimals are rounded half away from zero before the range check, and a date without a time parses as midnight.
    The syntax check is skipped for rows where ``prevalidated`` is true.
    """
    pattern = syntax_of(stored_type)
    value = text.try_cast(stored_type)
    if pattern is None:
        return value
    is_valid = _matches_pattern(text, pattern)
    return F.when(is_valid if prevalidated is None else prevalidated | is_valid, value)


def cast_to_spec(
    value: Column, from_type: str, spec: ColumnSpec, prevalidated: Column | None = None
) -> Column:
    """Cast a value according to its column spec, returning null if it does not conform.

    A string may exceed its maximum length only by trailing spaces, which are truncated.
    """
    if spec.max_length is not None:
        text = value.cast("string")
        return F.when(
            F.length(F.rtrim(text)) <= spec.max_length,
            F.substring(text, 1, spec.max_length),
        )
    if from_type == spec.stored_type:
        return value
    if from_type == "string":
        return parse_text(value, spec.stored_type, prevalidated)
    return value.try_cast(spec.stored_type)


def get_cast_error(
    value: Column, result: Column, from_type: str, spec: ColumnSpec
) -> Column:
    """Return the error code for a value given its ``result`` from ``cast_to_spec``, or null if it is valid."""
    numeric_pattern = _NUMERIC_PATTERNS.get(_base_type(spec.stored_type))
    if spec.is_text:
        error_code = F.lit(TOO_LONG)
    elif from_type != "string":
        error_code = F.lit(OUT_OF_RANGE)
    elif numeric_pattern:
        error_code = F.when(
            _matches_pattern(value, numeric_pattern), OUT_OF_RANGE
        ).otherwise(BAD_SYNTAX)
    else:
        error_code = F.lit(BAD_SYNTAX)
    return F.when(value.isNull(), MISSING if spec.required else None).when(
        result.isNull(), error_code
    )
