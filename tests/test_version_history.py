"""Tests for building version history from overlapping extracts. All payment data is synthetic."""

import pytest
from pyspark.sql import functions as F

from layerload.operators.extract_history import build_version_history
from tests.helpers import collect_sorted_rows, stages_run

SCHEMA = "extract_id bigint, payment_id bigint, amount bigint, note string"

EDGE_CASE_ROWS = [
    *[(1, 1, 5, "a"), (2, 1, 5, "a"), (4, 1, 6, "a"), (5, 1, 5, "a")] * 2,
    *[(1, 2, None, None), (2, 2, None, None), (3, 2, None, ""), (4, 2, None, None)],
    *[(None, 3, 1, "a"), (None, 3, 1, "a"), (1, 3, 2, "a")],
    *[(1, None, 1, "a"), (2, None, 2, "a"), (1, None, 1, "a")],
    *[(1, 4, 1, "a"), (1, 4, 2, "a"), (1, 4, 1, "a")],
]


def create_baseline_df(spark, num_rows: int):
    """Create a DataFrame in which each payment appears in two extracts."""
    df = spark.range(num_rows, numPartitions=4)
    return df.selectExpr(
        "id % 2 AS extract_id",
        "100 + id DIV 2 AS payment_id",
        "id % 7 AS amount",
        "'a' AS note",
    )


@pytest.mark.parametrize(
    "others", [0, 5000, 20_000], ids=["all keys hot", "some keys hot", "no key hot"]
)
def test_handles_nulls_duplicates_and_reverted_values(spark, others):
    history_df = build_version_history(
        spark.createDataFrame(EDGE_CASE_ROWS, SCHEMA).union(
            create_baseline_df(spark, others)
        ),
        ["payment_id"],
    )
    versions = collect_sorted_rows(history_df)
    assert versions[:10] == [
        *[(None, 1, 1, "a", 1, 2), (None, 2, 2, "a", 2, None)],
        *[(1, 1, 5, "a", 1, 4), (1, 2, 6, "a", 4, 5), (1, 3, 5, "a", 5, None)],
        *[
            (2, 1, None, None, 1, 3),
            (2, 2, None, "", 3, 4),
            (2, 3, None, None, 4, None),
        ],
        *[(3, 1, 1, "a", None, 1), (3, 2, 2, "a", 1, None)],
    ]
    # Conflicting rows within an extract have no defined order, but each distinct row yields one version.
    assert sorted(
        amount for payment_id, _, amount, *_ in versions if payment_id == 4
    ) == [1, 2]
    assert len(versions) == 12 + others


def test_empty_input_produces_no_versions(spark):
    assert not collect_sorted_rows(
        build_version_history(create_baseline_df(spark, 0), ["payment_id"])
    )


def test_each_row_is_shuffled_once(spark):
    with stages_run(spark) as stages:
        assert (
            len(
                collect_sorted_rows(
                    build_version_history(
                        create_baseline_df(spark, 20_000), ["payment_id"]
                    )
                )
            )
            == 20_000
        )
    assert 20_000 <= sum(stage.shuffleWriteRecords() for stage in stages) < 20_100


def test_hot_key_is_deduplicated_before_shuffle(spark):
    duplicates_df = spark.range(5000).select(
        F.col("id") % 2, F.lit(7), F.lit(1), F.lit("a")
    )
    with stages_run(spark) as stages:
        versions = collect_sorted_rows(
            build_version_history(
                create_baseline_df(spark, 20_000).union(duplicates_df), ["payment_id"]
            )
        )
    assert (versions[0], len(versions)) == ((7, 1, 1, "a", 0, None), 20_001)
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 20_100
