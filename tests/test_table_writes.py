"""Tests for validated writes and table merges in each storage layout."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from layerload.errors import ConstraintError
from layerload.model import (
    ACTOR,
    BATCH,
    DIMENSION,
    FACT,
    MONTHLY_PAYMENT,
    PAYMENT,
    RAW_RECORDS,
)
from layerload.operators.merge import SYNC, UPSERT, UPSERT_WHOLE_ROWS
from layerload.plans import table_merges
from layerload.plans.deliveries import append_deliveries
from layerload.plans.table_merges import merge_into, merge_tables
from layerload.plans.table_writes import (
    append_above_last_key,
    append_rows,
    append_unseen,
    compact_table,
    insert_new_rows,
    load_table,
    recreate_table,
    replace_table,
    truncate_table,
)
from tests.awkward_tables import make_payment_version
from tests.helpers import (
    at,
    create_dataframe,
    reference_merge,
    payment,
    collect_sorted_rows,
    write_parquet,
)

LAYOUTS = {
    "flat": PAYMENT,
    "monthly": MONTHLY_PAYMENT,
    "bucketed": PAYMENT.stored_in_buckets(3),
    "monthly-bucketed": MONTHLY_PAYMENT.stored_in_buckets(3),
}


@pytest.fixture(params=LAYOUTS)
def any_layout(request, bare_warehouse):
    bare_warehouse.provision({FACT: LAYOUTS[request.param]})
    return bare_warehouse


@pytest.fixture
def by_month(bare_warehouse):
    bare_warehouse.provision({FACT: MONTHLY_PAYMENT})
    return bare_warehouse


@pytest.fixture
def payments(spark):
    return lambda *rows: create_dataframe(spark, rows, PAYMENT)


INVALID_SOURCE_CASES = [
    ([payment(2), payment(2)], "payment_id: repeated"),
    ([payment(None)], "payment_id: missing"),
    ([payment(2, amount=None)], "amount: missing"),
    ([payment(2, time=None)], "payment_date: missing"),
]


def test_constraint_violations_leave_table_unchanged(any_layout, payments):
    replace_table(any_layout, FACT, payments(payment(1)))
    version = any_layout.version
    for rows, violation in INVALID_SOURCE_CASES:
        for write in (replace_table, lambda *args: merge_into(*args, UPSERT)):
            with pytest.raises(ConstraintError) as exc_info:
                write(any_layout, FACT, payments(*rows))
            assert exc_info.value.violations == {violation: 1}
    assert (any_layout.version, collect_sorted_rows(any_layout.read(FACT))) == (
        version,
        [payment(1)],
    )


def test_failed_write_preserves_existing_rows(warehouse, payments):
    replace_table(warehouse, FACT, payments(payment(1)))
    failing_expr = F.when(F.col("payment_id") == 9, F.raise_error("lost")).otherwise(
        F.col("rental_id")
    )
    df = (
        payments(*map(payment, range(10)))
        .repartition(4)
        .withColumn("rental_id", failing_expr)
    )
    with pytest.raises(Exception, match="lost"):
        replace_table(warehouse, FACT, df)
    assert collect_sorted_rows(warehouse.read(FACT)) == [payment(1)]


def test_external_batch_is_validated_before_merge(bare_warehouse, tmp_path):
    write_parquet(tmp_path / "batch.parquet", [payment(1), payment(1)], PAYMENT)
    bare_warehouse.provision(
        {BATCH: PAYMENT, FACT: PAYMENT},
        existing={BATCH: str(tmp_path / "batch.parquet")},
    )
    with pytest.raises(ConstraintError, match="repeated"):
        merge_tables(bare_warehouse, FACT, BATCH, UPSERT)


def test_length_limit_trims_excess_spaces_and_rejects_other_overflow(spark, warehouse):
    load_table(
        warehouse,
        DIMENSION,
        create_dataframe(spark, [(1, "é" * 44 + "    ", " b ", None)], ACTOR),
    )
    with pytest.raises(ConstraintError, match="last_name: too_long"):
        load_table(
            warehouse,
            DIMENSION,
            create_dataframe(spark, [(1, "a", "b" * 46, None)], ACTOR),
        )
    assert collect_sorted_rows(warehouse.read(DIMENSION)) == [
        (1, "é" * 44 + " ", " b ", None)
    ]


def test_load_table_casts_source_columns_by_name(warehouse, payments):
    source_df = (
        payments(payment(1))
        .select(*reversed(PAYMENT.names))
        .withColumn("amount", F.lit(" 1.005"))
    )
    load_table(warehouse, FACT, source_df.withColumn("staff_id", F.lit(7)))
    assert collect_sorted_rows(warehouse.read(FACT)) == [
        payment(1, staff=7, amount="1.01")
    ]
    with pytest.raises(ConstraintError, match="staff_id: out_of_range"):
        load_table(warehouse, FACT, source_df.withColumn("staff_id", F.lit(32768)))
    with pytest.raises(ValueError, match="amount"):
        replace_table(warehouse, FACT, source_df)


def test_appends_do_not_rewrite_existing_files(any_layout, payments):
    initial_segments = append_rows(any_layout, FACT, payments(payment(5))).segments
    with pytest.raises(ConstraintError, match="already stored"):
        append_rows(any_layout, FACT, payments(payment(5, 2), payment(6)))
    source_df = payments(payment(1), payment(5, 2), payment(9))
    assert [
        append_above_last_key(any_layout, FACT, source_df).rows for _ in range(2)
    ] == [1, 0]
    assert [insert_new_rows(any_layout, FACT, source_df).rows for _ in range(2)] == [
        1,
        0,
    ]
    assert any_layout.segments(FACT)[:1] == initial_segments
    compact_table(any_layout, FACT)
    assert len(any_layout.segments(FACT)) == 1
    assert collect_sorted_rows(any_layout.read(FACT)) == [
        payment(1),
        payment(5),
        payment(9),
    ]


def test_appended_deliveries_use_table_layout_and_conflict_only_with_accepted_keys(
    spark, any_layout, payments
):
    replace_table(any_layout, FACT, payments(payment(1)))
    delivery_keys = {1: [1, 2], 2: [2, 3, 4], 3: [1, 3, 4, 5], 4: [5]}
    records = [
        (0, delivery_id, f"{key},1,1,1,1.00,2007-0{key}-15 12:00:00")
        for delivery_id in delivery_keys
        for key in delivery_keys[delivery_id]
    ]
    receipts = append_deliveries(
        any_layout, FACT, create_dataframe(spark, records, RAW_RECORDS)
    )
    assert [
        (receipt.delivery.known_keys, receipt.table_rows) for receipt in receipts
    ] == [(1, 1), (0, 4), (3, 4), (0, 5)]
    spec = any_layout.spec(FACT)
    segments = any_layout.segments(FACT)
    months = {
        f"2007-0{month}-01" if spec.monthly_by else None for month in (2, 3, 4, 5)
    }
    assert {(segment.month, segment.bucketed) for segment in segments} == {
        (m, bool(spec.buckets)) for m in months
    }
    assert [row[0] for row in collect_sorted_rows(any_layout.read(FACT))] == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_append_unseen_deduplicates_against_external_files(
    bare_warehouse, payments, tmp_path
):
    existing_rows = [payment(1), payment(2, time="2007-01-01")]
    write_parquet(tmp_path / "history.parquet", existing_rows, PAYMENT)
    bare_warehouse.provision(
        {FACT: MONTHLY_PAYMENT}, existing={FACT: str(tmp_path / "history.parquet")}
    )
    assert (
        append_unseen(
            bare_warehouse, FACT, payments(payment(1), payment(3), payment(3))
        ).rows
        == 1
    )
    assert collect_sorted_rows(bare_warehouse.read(FACT, ["2007-03-01"])) == [
        payment(1),
        payment(3),
    ]


def test_truncate_preserves_schema_and_recreate_replaces_it(warehouse, payments):
    replace_table(warehouse, FACT, payments(payment(1)))
    truncate_table(warehouse, FACT)
    assert (dict(warehouse.read(FACT).dtypes), warehouse.read(FACT).count()) == (
        PAYMENT.types,
        0,
    )
    recreate_table(
        warehouse, FACT, payments(payment(1), payment(1, amount=None)).select("amount")
    )
    assert collect_sorted_rows(warehouse.read(FACT)) == [(None,), (Decimal("1.00"),)]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_merge_matches_reference_in_every_layout(
    request, any_layout, payments, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("no_broadcast")
    expected = make_payment_version(1, 0.7)
    replace_table(any_layout, FACT, payments(*expected))
    for seed, rule in ((2, UPSERT), (3, SYNC)):
        source_rows = make_payment_version(seed, 0.5)
        before, expected = expected, reference_merge(
            expected, source_rows, delete=rule is SYNC
        )
        result = merge_into(any_layout, FACT, payments(*source_rows), rule)
        assert collect_sorted_rows(any_layout.read(FACT)) == expected
        old_by_key, new_by_key = (
            {row[0]: row for row in rows} for rows in (before, expected)
        )
        updated = sum(
            old_by_key[key] != new_by_key[key] for key in old_by_key.keys() & new_by_key
        )
        inserted = len(new_by_key.keys() - old_by_key)
        deleted = len(old_by_key.keys() - new_by_key)
        assert result.counts == {
            "inserted": inserted,
            "updated": updated,
            "deleted": deleted,
        }


def test_merge_rewrites_only_changed_partitions(by_month, payments):
    january, february, march = (payment(n, time=f"2007-0{n}-10") for n in (1, 2, 3))
    replace_table(by_month, FACT, payments(january, february, march))
    before = {segment.month: segment for segment in by_month.segments(FACT)}

    moved_payment = payment(2, time="2007-04-01")
    merge_into(by_month, FACT, payments(january, moved_payment), UPSERT)
    after = {segment.month: segment for segment in by_month.segments(FACT)}
    assert list(after) == ["2007-01-01", "2007-03-01", "2007-04-01"]
    assert all(after[month] == before[month] for month in ("2007-01-01", "2007-03-01"))
    assert collect_sorted_rows(by_month.read_with_month(FACT))[1] == (
        *moved_payment,
        at("2007-04-01").date(),
    )

    version = by_month.version
    merge_into(by_month, FACT, payments(january, moved_payment), UPSERT_WHOLE_ROWS)
    assert by_month.version == version


def test_insert_only_merge_compacts_fragmented_partition(
    by_month, payments, monkeypatch
):
    monkeypatch.setattr(table_merges, "_MAX_FOLDERS_PER_MONTH", 2)
    segment_history = []
    for payment_id in range(3):
        merge_into(by_month, FACT, payments(payment(payment_id)), UPSERT)
        segment_history.append(by_month.segments(FACT))
    assert [len(segments) for segments in segment_history] == [1, 2, 1]
    assert segment_history[1][0] == segment_history[0][0]
    assert collect_sorted_rows(by_month.read(FACT)) == [
        payment(0),
        payment(1),
        payment(2),
    ]
