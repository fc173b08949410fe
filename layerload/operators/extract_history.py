"""Change history analysis over an archive of overlapping extracts.

``extracts`` holds a table's columns and ``extract_id``; a higher id is a newer export, and rows with the same extract
and key are duplicates. ``extract_log`` has one row per export. Hot keys are always deduplicated before a shuffle, so
each contributes at most one row per extract, and extracts are never joined to each other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerload.functions.rows import differing_columns
from layerload.functions.times import month_of, time_literal
from layerload.operators.joins import lookup_join
from layerload.operators.sketches import find_frequent_values

_HOT_KEY_FRACTION = 0.001


def _value_columns(extracts: DataFrame, key: Sequence[str]) -> list[str]:
    return [name for name in extracts.columns if name not in (*key, "extract_id")]


def _filter_by_runs(extracts: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter to the rows of the given export runs. Unlike a join, an id list lets the scan skip other extracts' files."""
    return extracts.filter(
        F.col("extract_id").isin(
            [run.extract_id for run in runs.select("extract_id").collect()]
        )
    )


def _with_run_count(
    df: DataFrame,
    extract_log: DataFrame,
    time_column: str,
    predicate: Callable[[Column], Column],
) -> DataFrame:
    """Add ``runs``: the number of runs that satisfy ``predicate`` and whose window contains the row's timestamp.

    Each run is exploded into the months that its window overlaps, which turns the range join into an equi-join.
    """
    start = F.col("window_start")
    end = F.col("window_end")
    months = F.sequence(
        month_of(start), month_of(end), F.make_ym_interval(months=F.lit(1))
    )
    run_months = extract_log.filter(start <= end).select(
        F.struct("*").alias("run"), F.explode(months).alias("month")
    )
    runs_by_month = run_months.groupBy("month").agg(F.collect_list("run").alias("runs"))

    def is_matching_run(run: Column) -> Column:
        return predicate(run) & F.col(time_column).between(
            run["window_start"], run["window_end"]
        )

    joined = lookup_join(
        df.withColumn("month", month_of(F.col(time_column))),
        runs_by_month,
        ["month"],
        "left",
    )
    return joined.withColumn(
        "runs", F.coalesce(F.array_size(F.filter("runs", is_matching_run)), F.lit(0))
    ).drop("month")


def find_late_arriving_rows(
    extracts: DataFrame, extract_log: DataFrame, key: Sequence[str], time_column: str
) -> DataFrame:
    """Return the keys that first appeared after an earlier export of their period had missed them.

    An earlier run missed a row if the row's timestamp is inside its window and no later than its export time.
    ``days_late`` counts calendar days from the row's timestamp to the first export that contained it.
    """

    def run_missed_row(run: Column) -> Column:
        return (run["extract_id"] < F.col("extract_id")) & (
            F.col(time_column) <= run["exported_at"]
        )

    by_key = _filter_by_runs(extracts, extract_log).groupBy(*key)
    first_seen = by_key.agg(
        F.min("extract_id").alias("extract_id"),
        F.min_by(time_column, "extract_id").alias(time_column),
    )
    late_rows = _with_run_count(
        first_seen, extract_log, time_column, run_missed_row
    ).filter(F.col("runs") > 0)
    return lookup_join(
        late_rows, extract_log.select("extract_id", "exported_at"), ["extract_id"]
    ).select(
        *key,
        F.col("extract_id").alias("first_extract_id"),
        time_column,
        F.col("runs").cast("bigint").alias("missed_extracts"),
        F.datediff(
            F.col("exported_at").cast("date"), F.col(time_column).cast("date")
        ).alias("days_late"),
    )


def _find_out_of_order_extracts(extract_log: DataFrame) -> list[int]:
    """Return the ids of extracts loaded before an older one or after a newer one. The log has one row per export."""
    runs = sorted(extract_log.select("extract_id", "loaded_at").collect())
    load_times = [run.loaded_at for run in runs]
    prefix_max = accumulate(load_times, max)
    suffix_min = reversed(list(accumulate(reversed(load_times), min)))
    return [
        run.extract_id
        for run, latest, earliest in zip(runs, prefix_max, suffix_min)
        if earliest < latest
    ]


def stale_overwrites(
    extracts: DataFrame, extract_log: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stale rows that would overwrite a different version already loaded from a newer extract.

    Only extracts that were loaded out of order are read. For each of their rows, a running maximum in load order
    finds the newest version that was loaded strictly before it.
    """
    value_columns = _value_columns(extracts, key)
    out_of_order_rows = extracts.filter(
        F.col("extract_id").isin(_find_out_of_order_extracts(extract_log))
    )
    versions = lookup_join(
        out_of_order_rows.distinct(),
        extract_log.select("extract_id", "loaded_at"),
        ["extract_id"],
    )
    load_order_window = Window.partitionBy(*key).orderBy("loaded_at")
    ranked = versions.withColumn("turn", F.dense_rank().over(load_order_window))
    prior_loads_window = (
        Window.partitionBy(*key)
        .orderBy("turn")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    current_row = F.struct(*value_columns)
    newest = F.col("newest")
    return (
        ranked.withColumn(
            "newest",
            F.max(F.struct("extract_id", current_row.alias("row"))).over(
                prior_loads_window
            ),
        )
        .filter(
            (newest["extract_id"] > F.col("extract_id"))
            & (newest["row"] != current_row)
        )
        .select(
            "extract_id",
            *key,
            newest["extract_id"].alias("newer_extract_id"),
            differing_columns(newest["row"], current_row, value_columns).alias(
                "changed_columns"
            ),
        )
    )


def diff_repeated_windows(
    extracts: DataFrame, extract_log: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Count the keys added, removed, changed and unchanged between consecutive exports of the same time window."""
    value_columns = _value_columns(extracts, key)
    period_window = Window.partitionBy("window_start", "window_end").orderBy(
        "extract_id"
    )
    pairs = extract_log.select(
        "extract_id",
        F.lag("extract_id").over(period_window).alias("previous_extract_id"),
    ).dropna()
    pair_ids = F.array("extract_id", "previous_extract_id")
    paired_runs = pairs.select(
        F.col("extract_id").alias("later_id"), F.explode(pair_ids).alias("extract_id")
    )
    is_later = F.col("extract_id") == F.col("later_id")
    values = F.struct(*value_columns)
    aligned = (
        lookup_join(_filter_by_runs(extracts, paired_runs), paired_runs, ["extract_id"])
        .groupBy(*key, "later_id")
        .agg(
            F.max(F.when(~is_later, values)).alias("old"),
            F.max(F.when(is_later, values)).alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    change_types = {
        "added": old.isNull(),
        "removed": new.isNull(),
        "changed": old != new,
        "unchanged": old == new,
    }
    by_extract = aligned.groupBy(F.col("later_id").alias("extract_id"))
    counts = by_extract.agg(
        *(F.count_if(condition).alias(name) for name, condition in change_types.items())
    )
    return pairs.join(counts, "extract_id", "left").fillna(0, list(change_types))


def _deduplicate_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate the rows of keys that could overload a task. Finding them takes one scan of only the key columns."""
    key_hash = F.xxhash64(*key)
    hot_keys = find_frequent_values(
        {"rows": df.select(key_hash)}, _HOT_KEY_FRACTION
    ).collect()
    is_hot = key_hash.isin([row.key_value for row in hot_keys])
    return df.filter(~is_hot).union(df.filter(is_hot).distinct()) if hot_keys else df


def build_version_history(extracts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history, with versions valid from ``from_extract_id`` until ``to_extract_id`` (null if latest).

    A version starts wherever a row differs from the key's previous row. Absence from an extract is not a delete.
    Duplicates sort next to each other and so start no extra version, which makes one shuffle by key enough.
    """
    value_columns = _value_columns(extracts, key)
    version_window = Window.partitionBy(*key).orderBy("extract_id", *value_columns)
    # Lag each column separately: a lagged struct would be shuffled in addition to the columns that it duplicates.
    previous_row = F.struct(
        *(F.lag(name).over(version_window).alias(name) for name in value_columns)
    )
    is_new_version = (F.row_number().over(version_window) == 1) | ~F.struct(
        *value_columns
    ).eqNullSafe(previous_row)
    flagged = _deduplicate_hot_keys(extracts, key).withColumn("begins", is_new_version)
    return flagged.filter("begins").select(
        *key,
        F.row_number().over(version_window).alias("version_no"),
        *value_columns,
        F.col("extract_id").alias("from_extract_id"),
        F.lead("extract_id").over(version_window).alias("to_extract_id"),
    )


def get_snapshot_as_of(
    extracts: DataFrame,
    extract_log: DataFrame,
    key: Sequence[str],
    time_column: str,
    as_of: datetime,
) -> DataFrame:
    """Return a point-in-time snapshot from the exports up to ``as_of``, with each row's source ``extract_id``.

    Each key's latest row is kept, unless the key is missing from a newer export that covers that row's timestamp.
    """
    eligible_runs = extract_log.filter(F.col("exported_at") <= time_literal(as_of))
    latest_values = [
        F.max_by(name, "extract_id").alias(name)
        for name in _value_columns(extracts, key)
    ]
    latest_rows = (
        _filter_by_runs(extracts, eligible_runs)
        .groupBy(*key)
        .agg(*latest_values, F.max("extract_id").alias("extract_id"))
    )
    with_later_runs = _with_run_count(
        latest_rows,
        eligible_runs,
        time_column,
        lambda run: run["extract_id"] > F.col("extract_id"),
    )
    return with_later_runs.filter(F.col("runs") == 0).drop("runs")
