"""Compare and merge two versions of a row.

A version is a struct of the row's non-key columns, or null if the key is missing on that side. Comparisons are
null-safe: two nulls are equal, and null differs from every non-null value.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Takes the existing version (null for a new key), the incoming version and the column names; returns the merged row.
Combine = Callable[[Column, Column, Sequence[str]], Column]

# Returns a sort key for a version; higher is newer.
Rank = Callable[[Column], Column]


def _names_if_different(old: Column, new: Column, names: Sequence[str]) -> list[Column]:
    return [F.when(~old[name].eqNullSafe(new[name]), name) for name in names]


def differing_columns(old: Column, new: Column, names: Sequence[str]) -> Column:
    """Return the names of the columns that differ, in order."""
    return F.array_remove(
        F.array(*(F.when(old[n].eqNullSafe(new[n]), "").otherwise(n) for n in names)),
        "",
    )


def changed_columns(old: Column, new: Column, names: Sequence[str]) -> Column:
    """Return the names of the columns that differ, or an empty array if either version is null."""
    return F.when(old != new, differing_columns(old, new, names)).otherwise(F.array())


def first_difference(old: Column, new: Column, names: Sequence[str]) -> Column:
    """Return the name of the first column that differs, or null if none does."""
    return F.coalesce(*_names_if_different(old, new, names))


def count_differences(old: Column, new: Column, names: Sequence[str]) -> Column:
    return reduce(
        operator.add, ((~old[name].eqNullSafe(new[name])).cast("int") for name in names)
    )


def first_changed_column(old: Column, new: Column, names: Sequence[str]) -> Column:
    """Update only the first column that differs; later columns keep their existing values.

    A row that differs in k columns therefore needs k merges to converge.
    """
    values, prefix_equal = [], F.lit(True)
    for name in names:
        existing, incoming = old[name], new[name]
        values.append(F.when(prefix_equal, incoming).otherwise(existing).alias(name))
        prefix_equal = prefix_equal & existing.eqNullSafe(incoming)
    return F.when(old != new, F.struct(*values)).otherwise(new)


def whole_row(old: Column, new: Column, names: Sequence[str]) -> Column:
    """Overwrite every column with the incoming version."""
    return new


def keep_stored(old: Column, new: Column, names: Sequence[str]) -> Column:
    """Keep the existing row unchanged. Intended for merges without inserts."""
    return old


def take_newer_row(rank: Rank) -> Combine:
    """Return a merge function that overwrites an existing row only if the incoming version ranks higher."""

    def combine(old: Column, new: Column, names: Sequence[str]) -> Column:
        return F.when(rank(old) >= rank(new), old).otherwise(new)

    return combine
