"""Compute the result of several consecutive fact loads in one pass.

A fact load syncs landing into the batch table and then upserts the batch into the fact table, each merge updating one
column per row. Keys are independent, so there is no need to join and rewrite the fact table once per load. Each key's
few incoming rows are grouped once and the merges are applied to them in load order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerload.functions.evaluation import evaluate_once
from layerload.functions.rows import count_differences, first_changed_column
from layerload.operators.merge import MergeRule, pack_values, value_names


def collect_arrivals(
    loads: DataFrame, key: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Collect each key's ``arrivals`` in load order: a 1-based ``load_no`` and a ``row`` struct of the named columns.

    Duplicates within a load are removed before the shuffle, so a key has at most one entry per load.
    """
    arrival = F.struct("load_no", F.struct(*names).alias("row"))
    return loads.groupBy(*key).agg(
        F.sort_array(F.collect_set(arrival)).alias("arrivals")
    )


def build_repeated_arrivals(
    df: DataFrame, key: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Build ``arrivals`` without a shuffle, given one row per key that is identical in each of its ``load_nos``."""
    repeated_rows = F.array_repeat(F.struct(*names), F.size("load_nos"))
    arrays_df = df.select(
        *key, F.sort_array("load_nos").alias("load_no"), repeated_rows.alias("row")
    )
    return arrays_df.select(*key, F.arrays_zip("load_no", "row").alias("arrivals"))


def compute_batch_versions(
    arrivals: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compute ``versions`` for every key with ``arrivals``: the batch table's ``row`` after each of those loads."""
    value_columns = value_names(batch, key)

    def apply_load(acc: Column, arrival: Column) -> Column:
        previous = F.element_at(acc, -1)
        load_gap = arrival["load_no"] - previous["load_no"]
        # A load without the key deletes it from the batch table, so after a gap it is reinserted.
        stored = F.when(load_gap == 1, previous["row"]).when(
            load_gap == 0, F.raise_error("a load has differing rows for one key")
        )
        row = first_changed_column(stored, arrival["row"], value_columns)
        return F.concat(
            acc,
            F.array(F.struct(arrival["load_no"].alias("load_no"), row.alias("row"))),
        )

    initial_state = F.array(
        F.struct(F.lit(0).alias("load_no"), F.col("stored").alias("row"))
    )
    merged = F.slice(
        F.aggregate("arrivals", initial_state, apply_load), 2, F.size("arrivals")
    )
    versions = F.when(
        F.isnull("stored") & (F.size("arrivals") == 1), F.col("arrivals")
    ).otherwise(merged)
    return arrivals.join(pack_values(batch, key, "stored"), list(key), "left").select(
        *key, versions.alias("versions")
    )


def get_final_batch(
    versions: DataFrame, key: Sequence[str], last_load_no: int
) -> DataFrame:
    """Return the batch table after the last load, which contains exactly that load's keys."""
    latest_versions = versions.select(*key, F.element_at("versions", -1).alias("last"))
    return latest_versions.filter(F.col("last.load_no") == last_load_no).select(
        *key, "last.row.*"
    )


def _upsert_each_version(old: Column, new: Column, names: Sequence[str]) -> Column:
    return F.aggregate(
        new["versions"]["row"],
        old,
        lambda fact, batch: first_changed_column(fact, batch, names),
    )


# Merges the result of ``compute_batch_versions`` into the fact table, equivalent to one upsert after each load.
UPSERT_VERSIONS = MergeRule(_upsert_each_version, reads=("versions",))


def _join_layers(
    landing: DataFrame, batch: DataFrame, fact: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    value_columns = value_names(fact, key)
    joined = pack_values(landing, key, "landed", value_columns).join(
        pack_values(batch, key, "batch", value_columns), list(key), how
    )
    return joined.join(pack_values(fact, key, "fact"), list(key), "left")


def find_partially_updated_rows(
    landing: DataFrame, batch: DataFrame, fact: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the fact rows that would still differ from landing after one load.

    ``columns_behind`` counts the columns that still differ. ``mixed`` flags a combination of values that was in
    none of the three tables.
    """
    value_columns = value_names(fact, key)
    landing_row = F.col("landed")
    result = F.col("result")
    merged = (
        _join_layers(landing, batch, fact, key, "left")
        .filter((F.col("batch") != landing_row) | (F.col("fact") != landing_row))
        .withColumn(
            "synced", first_changed_column(F.col("batch"), landing_row, value_columns)
        )
        .withColumn(
            "result",
            evaluate_once(
                first_changed_column(F.col("fact"), F.col("synced"), value_columns)
            ),
        )
    )
    return merged.filter(result != landing_row).select(
        *key,
        "result.*",
        count_differences(result, landing_row, value_columns).alias("columns_behind"),
        (~result.eqNullSafe(F.col("batch")) & ~result.eqNullSafe(F.col("fact"))).alias(
            "mixed"
        ),
    )


def _count_equality_patterns(
    landing: DataFrame, batch: DataFrame, fact: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Count the ``keys`` per pattern of column equality across the three tables, since merges depend only on equality.

    Values are encoded as 0 if they match landing, else 1 if they match the batch, else 2.
    """
    value_columns = value_names(fact, key)
    landing_row = F.col("landed")
    batch_row = F.col("batch")
    fact_row = F.col("fact")

    def encode_row(row: Column, *reference_rows: Column) -> Column:
        def encode_column(name: str) -> Column:
            matches = (
                F.when(row[name].eqNullSafe(other[name]), i)
                for i, other in enumerate(reference_rows)
            )
            return F.coalesce(*matches, F.lit(len(reference_rows))).alias(name)

        return F.when(row.isNotNull(), F.struct(*map(encode_column, value_columns)))

    by_pattern = _join_layers(landing, batch, fact, key, "full").groupBy(
        encode_row(landing_row).alias("landed"),
        encode_row(batch_row, landing_row).alias("batch"),
        encode_row(fact_row, landing_row, batch_row).alias("fact"),
    )
    return by_pattern.agg(F.count("*").alias("keys"))


def simulate_reloads(
    landing: DataFrame, batch: DataFrame, fact: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Count the changes made by each repeated run of one load, up to and including the first no-op run.

    After n runs both tables match landing in their first n value columns, so the load converges in at most one
    run per value column. One join groups the keys into a few equality patterns, and the merges are simulated
    on those.
    """
    value_columns = value_names(fact, key)

    def apply_reload(acc: Column, _: Column) -> Column:
        previous = F.element_at(acc, -1)
        synced = F.array(
            first_changed_column(previous["batch"], F.col("landed"), value_columns)
        )

        def upsert_fact(row: Column) -> Column:
            return F.struct(
                row.alias("batch"),
                first_changed_column(previous["fact"], row, value_columns).alias(
                    "fact"
                ),
            )

        return F.concat(acc, F.transform(synced, upsert_fact))

    initial_state = F.array(
        F.struct("batch", F.when(F.isnotnull("landed"), F.col("fact")).alias("fact"))
    )
    patterns = _count_equality_patterns(landing, batch, fact, key)
    states = patterns.select(
        "keys",
        F.aggregate(F.lit(value_columns), initial_state, apply_reload).alias("states"),
    )
    rounds = states.withColumn(
        "round_no", F.explode(F.sequence(F.lit(1), F.lit(len(value_columns))))
    )
    before = F.col("states")[F.col("round_no") - 1]
    after = F.col("states")[F.col("round_no")]
    change_types = {
        "batch_inserted": before["batch"].isNull() & after["batch"].isNotNull(),
        "batch_updated": before["batch"] != after["batch"],
        "batch_deleted": before["batch"].isNotNull() & after["batch"].isNull(),
        "fact_inserted": before["fact"].isNull() & after["fact"].isNotNull(),
        "fact_updated": before["fact"] != after["fact"],
    }
    totals = [
        F.sum(F.when(condition, F.col("keys")).otherwise(0)).alias(name)
        for name, condition in change_types.items()
    ]
    change_counts = rounds.filter(before != after).groupBy("round_no").agg(*totals)
    # Every round after a no-op is also a no-op, so the rounds with changes are numbered consecutively from 1.
    zeros = [F.lit(0).cast("bigint").alias(name) for name in change_types]
    noop_round = F.struct((F.count("*") + 1).cast("int").alias("round_no"), *zeros)
    return change_counts.agg(
        F.array_append(F.collect_list(F.struct("*")), noop_round).alias("lines")
    ).select(F.inline("lines"))
