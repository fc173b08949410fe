"""Joins that handle data skew by salting hot keys."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerload.operators.sizing import fits_broadcast
from layerload.operators.sketches import find_frequent_values
from layerload.schema import quoted
from layerload.session import run_concurrently

FIRST_OF_KEY = "_first_of_key"

_SALT = "_salt"
_HEAVY_KEYS_PER_SIDE = 1000

# Salts per shuffle partition, divided among the hot keys by weight. With only one, the salts would collide.
_SALTS_PER_TASK = 16


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = True,
    suffixes: tuple[str, str] = ("_x", "_y"),
    keys_from: DataFrame | None = None,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to ``lookup`` (``inner`` or ``left``), preserving the column order of both.

    The join key appears once, and other overlapping column names get the ``suffixes``. The join is null-safe
    unless ``nulls_match`` is false, and duplicate keys produce one row per matching pair.

    A lookup within the broadcast limit is broadcast by Spark, so that ``df`` is not shuffled. Otherwise, one extra
    scan of the join key detects the hot keys that would overload a task. Their rows are salted across all shuffle
    partitions, and only the matching rows on the other side are replicated. If ``df`` is expensive to compute, pass
    its source as ``keys_from`` to scan that instead.

    Pass columns of ``df`` as ``groups`` to count keys per group with ``count_distinct_keys``. This requires a lookup
    with one row per key, and reuses the join's shuffle and sort if ``nulls_match`` is false.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup join is inner or left, not {how!r}")
    overlapping = (set(df.columns) & set(lookup.columns)) - set(on)

    def qualify_columns(
        alias: str, columns: Sequence[str], suffix: str
    ) -> list[Column]:
        return [
            F.col(f"{alias}.{quoted(name)}").alias(
                name + suffix if name in overlapping else name
            )
            for name in columns
        ]

    output_columns = qualify_columns("l", df.columns, suffixes[0]) + qualify_columns(
        "r", [n for n in lookup.columns if n not in on], suffixes[1]
    )
    equal = Column.eqNullSafe if nulls_match else operator.eq
    conditions = [
        equal(F.col(f"l.{quoted(name)}"), F.col(f"r.{quoted(name)}")) for name in on
    ]
    if not fits_broadcast(lookup):
        df, lookup = _salt_join_inputs(
            df, lookup, on, keys_from, groups, spread_lookup=how == "inner"
        )
        conditions.append(F.col(f"l.{_SALT}") == F.col(f"r.{_SALT}"))
    elif groups:
        df = df.withColumn(FIRST_OF_KEY, F.lit(None).cast("boolean"))
    output_columns += [F.col(FIRST_OF_KEY)] if groups else []
    return (
        df.alias("l")
        .join(lookup.alias("r"), reduce(operator.and_, conditions), how)
        .select(*output_columns)
    )


def count_distinct_keys(key: str) -> Column:
    """Return the exact count of distinct non-null keys in each of the ``groups`` of a ``lookup_join``.

    If the join put all rows of a key in one task, ``FIRST_OF_KEY`` is true for one of them per group, so a plain count
    is enough. For salted keys, or after a broadcast, it is null. Only those keys are shuffled for a distinct count.
    """
    is_first = F.col(FIRST_OF_KEY)
    value = F.col(quoted(key))
    return F.count(F.when(is_first, value)) + F.count_distinct(
        F.when(is_first.isNull(), value)
    )


def _with_first_of_key(
    df: DataFrame, join_key: Sequence[str], groups: Sequence[str], is_salted: Column
) -> DataFrame:
    """Add ``FIRST_OF_KEY``, leaving the rows partitioned and sorted as the join requires."""
    # A window buffers its whole partition. Rows of hot keys need no row number, so each gets its own window partition.
    salted_row_id = F.when(is_salted, F.monotonically_increasing_id())
    row_number = F.row_number().over(
        Window.partitionBy(*map(quoted, [*join_key, *groups]), salted_row_id).orderBy(
            _SALT
        )
    )
    return df.repartition(*map(quoted, join_key)).withColumn(
        FIRST_OF_KEY, F.when(~is_salted, row_number == 1)
    )


def _find_heavy_keys(
    row_keys: DataFrame, lookup_keys: DataFrame
) -> dict[int, tuple[int, int]]:
    """Map the most frequent keys of either side to their row counts on both, using 1 where too rare to be detected.

    This only selects the keys to salt. All other keys are joined unsalted, so the join result does not depend on it.
    """
    frequent_keys = find_frequent_values(
        {"rows": row_keys}, min_share=1 / _HEAVY_KEYS_PER_SIDE
    )
    duplicate_keys = (
        lookup_keys.toDF("key").groupBy("key").count().filter(F.col("count") > 1)
    )
    top_duplicates = duplicate_keys.orderBy(F.desc("count"), "key").limit(
        _HEAVY_KEYS_PER_SIDE
    )
    left_rows, right_rows = run_concurrently(
        row_keys.sparkSession,
        frequent_keys.drop("key_column").collect,
        top_duplicates.collect,
    )
    left_counts = dict(left_rows)
    right_counts = dict(right_rows)
    return {
        key: (left_counts.get(key, 1), right_counts.get(key, 1))
        for key in sorted(left_counts | right_counts)
    }


def _salt_join_inputs(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    keys_from: DataFrame | None,
    groups: Sequence[str],
    spread_lookup: bool,
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides so that every matching pair of rows is joined exactly once.

    Each key is weighted by its join output size, since a modest share of both sides can still overload one task.
    With ``groups``, ``FIRST_OF_KEY`` is also added to ``df``.
    """
    common_types = (
        df.select(*map(quoted, on)).union(lookup.select(*map(quoted, on))).dtypes
    )
    key_hash = F.xxhash64(
        *(F.col(quoted(name)).cast(dtype) for name, dtype in common_types)
    )
    heavy_keys = _find_heavy_keys(
        (df if keys_from is None else keys_from).select(key_hash),
        lookup.select(key_hash),
    )
    total_salts = _SALTS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    total_pairs = sum(map(math.prod, heavy_keys.values()))
    salt_shares = {
        key: total_salts * math.prod(row_counts) // total_pairs
        for key, row_counts in heavy_keys.items()
    }
    salts_per_key = {key: share for key, share in salt_shares.items() if share > 1}
    salt_count = F.expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in salts_per_key.items())})"
    )[key_hash]
    right_skewed_keys = [
        key
        for key in salts_per_key
        if spread_lookup and heavy_keys[key][1] > heavy_keys[key][0]
    ]
    left_skewed_keys = [key for key in salts_per_key if key not in right_skewed_keys]

    def with_salt(
        input_df: DataFrame, split_keys: list[int], replicated_keys: list[int]
    ) -> DataFrame:
        # Unlike a random salt, this is deterministic across task retries. The partition id separates duplicate rows.
        row_salt = F.pmod(
            F.hash(F.spark_partition_id(), *map(quoted, input_df.columns)), salt_count
        )
        salted = input_df.withColumn(
            _SALT,
            (
                F.when(key_hash.isin(split_keys), row_salt).otherwise(0)
                if split_keys
                else F.lit(0)
            ),
        )
        if not replicated_keys:
            return salted
        max_salt = F.when(key_hash.isin(replicated_keys), salt_count - 1).otherwise(
            F.col(_SALT)
        )
        return salted.withColumn(_SALT, F.explode(F.sequence(_SALT, max_salt)))

    df = with_salt(df, left_skewed_keys, right_skewed_keys)
    if groups:
        # Without a hot key the salt is a constant, which Spark drops from the join.
        df = _with_first_of_key(
            df,
            [*on, _SALT] if salts_per_key else on,
            groups,
            key_hash.isin(list(salts_per_key)),
        )
    return df, with_salt(lookup, right_skewed_keys, left_skewed_keys)
