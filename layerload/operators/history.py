"""Look up a batch's keys in a large history table without shuffling the full table.

A batch's matches are concentrated in a month or two, but a corrected date can put one in any month. Only the dense
months are joined with all their columns. The keys of the sparse months are broadcast and matched during the scan.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerload.functions.times import in_months, month_of
from layerload.operators.sizing import fits_broadcast, max_broadcast_keys
from layerload.schema import TableSpec
from layerload.session import materialize

MONTH_COLUMN = "_month"


def month_partition_value(timestamp: Column) -> Column:
    return month_of(timestamp).cast("string")


def _split_sparse_and_dense_months(
    keys: DataFrame, spec: TableSpec
) -> tuple[list[str], list[str]]:
    """Split the months into sparse (the smallest ones, whose keys together fit in a broadcast) and dense (the rest)."""
    month_counts = sorted(
        (count, month) for month, count in keys.groupBy(MONTH_COLUMN).count().collect()
    )
    limit = max_broadcast_keys(keys.select(*spec.key))
    months = [month for _, month in month_counts]
    num_sparse = sum(
        total <= limit for total in accumulate(count for count, _ in month_counts)
    )
    return months[:num_sparse], months[num_sparse:]


def find_candidate_matches(
    stored: DataFrame,
    incoming: DataFrame,
    spec: TableSpec,
    scratch_dir: str | None = None,
) -> DataFrame:
    """Return a superset of the stored rows that share a key with ``incoming``.

    Keys within the broadcast limit filter the history exactly. Larger key sets are first located by a join that
    shuffles only the history's keys and months; its result is written to the new directory ``scratch_dir``.
    """
    key = list(spec.key)
    if fits_broadcast(incoming.select(*key)):
        return stored.join(incoming, key, "left_semi")
    if not spec.monthly_by:
        return stored
    timestamp = F.col(spec.monthly_by)
    matched = stored.select(*key, month_of(timestamp).alias(MONTH_COLUMN)).join(
        incoming, key, "left_semi"
    )
    key_months = materialize(
        matched.withColumn(MONTH_COLUMN, F.col(MONTH_COLUMN).cast("string")),
        scratch_dir,
    )
    sparse_months, dense_months = _split_sparse_and_dense_months(key_months, spec)
    sparse_keys = F.broadcast(
        key_months.filter(F.col(MONTH_COLUMN).isin(sparse_months)).select(*key)
    )
    sparse_matches = stored.filter(in_months(timestamp, sparse_months)).join(
        sparse_keys, key, "left_semi"
    )
    return stored.filter(in_months(timestamp, dense_months)).unionByName(sparse_matches)


def exclude_keys(
    stored: DataFrame, keys: DataFrame, key_count: int, spec: TableSpec
) -> tuple[DataFrame, DataFrame]:
    """Anti-join the stored rows against ``keys``, which has ``key_count`` rows and includes ``MONTH_COLUMN``.

    Return two DataFrames: the rows that were not shuffled, and the shuffled rows of the dense months.
    """
    key = list(spec.key)
    dense_months = (
        _split_sparse_and_dense_months(keys, spec)[1]
        if key_count > max_broadcast_keys(keys.select(*key))
        else []
    )
    is_dense_row = in_months(F.col(spec.monthly_by), dense_months)
    is_dense_key = F.col(MONTH_COLUMN).isin(dense_months)
    sparse_keys = F.broadcast(keys.filter(~is_dense_key).select(*key))
    unshuffled = stored.filter(~is_dense_row.eqNullSafe(True)).join(
        sparse_keys, key, "left_anti"
    )
    return unshuffled, stored.filter(is_dense_row).join(
        keys.filter(is_dense_key), key, "left_anti"
    )
