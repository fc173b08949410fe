"""Tests for the merge rules as pure DataFrame transformations."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from layerload.functions.rows import take_newer_row
from layerload.functions.times import TimeWindow
from layerload.model import ACTOR, PAYMENT
from layerload.operators.merge import (
    DELETE_ONLY,
    SYNC,
    SYNC_WHOLE_ROWS,
    UPDATE_ONLY,
    UPSERT,
    UPSERT_WHOLE_ROWS,
    MergeRule,
    merge,
    window_sync_rule,
)
from layerload.schema import ColumnSpec, TableSpec
from tests.helpers import (
    at,
    create_dataframe,
    reference_merge,
    payment,
    collect_sorted_rows,
)

UNCHANGED_ROW = payment(1, 10, 1, amount="2.50")
ONE_COLUMN_CHANGE = payment(2, 20, 1, amount="3.00"), payment(2, 20, 1, amount="4.00")
THREE_COLUMN_CHANGE = payment(3, 30, 1, amount="5.00"), payment(3, 31, 2, amount="6.00")
PARTIALLY_UPDATED_ROW = payment(3, 31, 1, amount="5.00")
GONE = payment(4, 40, 2, amount="7.00")
NEW = payment(5, 50, 1, amount="8.00")

TARGET_ROWS = [UNCHANGED_ROW, ONE_COLUMN_CHANGE[0], THREE_COLUMN_CHANGE[0], GONE]
SOURCE_ROWS = [UNCHANGED_ROW, ONE_COLUMN_CHANGE[1], THREE_COLUMN_CHANGE[1], NEW]


def run_merge(spark, target, source, rule, spec=PAYMENT):
    return collect_sorted_rows(
        merge(
            create_dataframe(spark, target, spec),
            create_dataframe(spark, source, spec),
            spec.key,
            rule,
        )
    )


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (SYNC, [UNCHANGED_ROW, ONE_COLUMN_CHANGE[1], PARTIALLY_UPDATED_ROW, NEW]),
        (
            UPSERT,
            [UNCHANGED_ROW, ONE_COLUMN_CHANGE[1], PARTIALLY_UPDATED_ROW, GONE, NEW],
        ),
        (
            UPDATE_ONLY,
            [UNCHANGED_ROW, ONE_COLUMN_CHANGE[1], PARTIALLY_UPDATED_ROW, GONE],
        ),
        (DELETE_ONLY, TARGET_ROWS[:3]),
        (SYNC_WHOLE_ROWS, SOURCE_ROWS),
        (UPSERT_WHOLE_ROWS, [*SOURCE_ROWS[:3], GONE, NEW]),
    ],
)
def test_merge_rule_produces_expected_rows(spark, rule, expected):
    assert run_merge(spark, TARGET_ROWS, SOURCE_ROWS, rule) == expected


def test_upsert_needs_three_runs_for_three_changed_columns(spark):
    target = [THREE_COLUMN_CHANGE[0]]
    source = [THREE_COLUMN_CHANGE[1]]
    for _ in range(3):
        assert target != source
        target = run_merge(spark, target, source, UPSERT)
    assert target == source


def test_empty_source_clears_target_on_sync_but_not_upsert(spark):
    assert run_merge(spark, TARGET_ROWS, [], SYNC) == []
    assert run_merge(spark, TARGET_ROWS, [], UPSERT) == TARGET_ROWS


def test_source_columns_match_by_name(spark):
    source_df = create_dataframe(spark, SOURCE_ROWS, PAYMENT).select(
        *reversed(PAYMENT.names)
    )
    assert (
        collect_sorted_rows(
            merge(
                create_dataframe(spark, TARGET_ROWS, PAYMENT),
                source_df,
                PAYMENT.key,
                SYNC_WHOLE_ROWS,
            )
        )
        == SOURCE_ROWS
    )


def test_merge_supports_composite_key_in_any_column_position(spark):
    columns = (
        ColumnSpec("v", "int"),
        ColumnSpec("a", "int", True),
        ColumnSpec("b", "string", True),
    )
    spec = TableSpec(columns, key=("b", "a"))
    result = run_merge(
        spark, [(1, 1, "x"), (2, 1, "y")], [(None, 1, "x"), (3, 2, "x")], UPSERT, spec
    )
    assert result == [(None, 1, "x"), (2, 1, "y"), (3, 2, "x")]


def test_window_sync_deletes_only_inside_window(spark):
    before_start = payment(1, time="2007-02-28 23:59:59.999999")
    at_end = payment(2, time="2007-04-01")
    outside_window = payment(3, time="2007-01-01")
    moved_into_window = payment(3, 9, time="2007-03-02")
    rule = window_sync_rule(TimeWindow.month(2007, 3), "payment_date")
    assert run_merge(
        spark, [before_start, at_end, outside_window], [moved_into_window], rule
    ) == [before_start, moved_into_window]


def test_versioned_merge_updates_only_when_source_is_newer(spark):
    rule = MergeRule(take_newer_row(lambda row: row["rental_id"]))
    target = [payment(1, 1, rental=5), payment(2, 1, rental=5), payment(3, 1, rental=5)]
    source = [
        payment(1, 2, rental=4),
        payment(2, 2, rental=5),
        payment(3, 2, rental=6),
        payment(4, 2, rental=0),
    ]
    assert run_merge(spark, target, source, rule) == [*target[:2], *source[2:]]


_NAME_STRATEGY = st.sampled_from([None, "", "a", "A", "a "])
_ACTOR_VALUES_STRATEGY = st.none() | st.tuples(
    _NAME_STRATEGY, _NAME_STRATEGY, st.sampled_from([None, at("2007-01-01")])
)


@given(
    st.lists(
        st.tuples(_ACTOR_VALUES_STRATEGY, _ACTOR_VALUES_STRATEGY),
        min_size=60,
        max_size=120,
    )
)
def test_single_column_merges_match_reference_implementation(spark, value_pairs):
    target, source = (
        [(key, *pair[side]) for key, pair in enumerate(value_pairs) if pair[side]]
        for side in (0, 1)
    )
    assert run_merge(spark, target, source, SYNC, ACTOR) == reference_merge(
        target, source, delete=True
    )
    assert run_merge(spark, target, source, UPSERT, ACTOR) == reference_merge(
        target, source, delete=False
    )
