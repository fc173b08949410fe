"""Optimizer barriers that prevent repeated evaluation of expensive expressions.

Predicate pushdown moves a filter below a projection by inlining the projected expressions, so filtering on parsed
values repeats the parsing, often several times. The optimizer cannot inline through a generator, and a generator that
emits exactly one row leaves the result unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Prevent downstream filters from re-evaluating an expression. Valid only as a top-level ``select`` column."""
    return F.explode(F.array(value))


def evaluate_columns_once(df: DataFrame) -> DataFrame:
    """Return the same rows, with every column evaluated only once."""
    return df.select(F.inline(F.array(F.struct("*"))))
