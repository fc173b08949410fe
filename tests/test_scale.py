"""Tests for the query plan properties that determine scalability on very large tables."""

import re
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from layerload.model import (
    BATCH,
    FACT,
    MONTHLY_PAYMENT,
    PAYMENT,
    build_warehouse_tables,
)
from layerload.operators.joins import lookup_join
from layerload.operators.merge import (
    UPSERT,
    UPSERT_WHOLE_ROWS,
    merge,
    get_latest_per_key,
    window_sync_rule,
)
from layerload.operators.sizing import (
    repartition_small_input,
    estimate_bucket_count,
    estimate_size_bytes,
)
from layerload.plans.table_merges import merge_into, merge_tables
from layerload.plans.table_writes import compact_table, replace_table
from layerload.queries import (
    audits,
    bookings,
    estimates,
    exports,
    landing,
    merges,
    merges_sql,
)
from layerload.queries.workspace import MARCH, create_scratch_warehouse, table
from layerload.schema import ColumnSpec
from layerload.session import (
    SHARED_FOLDER_KEY,
    materialize,
    create_scratch_folder,
    temporary_folder,
)
from tests.helpers import (
    assert_matches_sql,
    get_query_plan,
    collect_sorted_rows,
    settings,
)

READ_ONLY_QUERIES = [
    *(
        audits.find_actor_namesakes,
        audits.find_double_payments,
        audits.diff_source_and_stage,
    ),
    *(
        audits.find_half_updated_payments,
        audits.find_late_payments,
        audits.find_stale_overwrites,
    ),
    *(
        audits.compare_repeated_extracts,
        audits.payment_version_history,
        audits.rebuild_fact_as_of,
    ),
    *(
        bookings.booking_enrich_one_to_one,
        bookings.booking_hotel_month_revenue,
        bookings.booking_segment_totals,
    ),
    *(
        bookings.booking_unmatched_rows,
        bookings.booking_join_fanout,
        bookings.resolve_dates_by_hotel,
    ),
    *(
        landing.check_payment_csv_fields,
        landing.check_payment_csv_keys,
        landing.infer_csv_types,
    ),
    *(merges.plan_payment_sync, estimates.approx_hot_keys, estimates.approx_key_splits),
]


def count_plan_operators(df) -> Counter:
    return Counter(re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE))


@pytest.mark.parametrize("query", READ_ONLY_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_cartesian_product_python_udf_or_forced_broadcast(
    spark, sample_dir, no_broadcast, query
):
    operator_counts = count_plan_operators(query(spark, sample_dir))
    assert operator_counts["Scan"]
    assert not [
        name
        for name in operator_counts
        if re.search("Cartesian|Broadcast|Python|Pandas|Arrow", name)
    ]


def test_time_window_filter_is_pushed_down(spark, sample_dir):
    plan = get_query_plan(merges.plan_payment_sync(spark, sample_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(payment_date", plan)


def test_report_prunes_unused_columns(spark, sample_dir):
    read_schemas = " ".join(
        re.findall(
            "ReadSchema: (.*)",
            get_query_plan(bookings.booking_hotel_month_revenue(spark, sample_dir)),
        )
    )
    assert not re.search("address|name|room_type|age", read_schemas)


def test_filters_do_not_duplicate_split_expression(spark, sample_dir):
    assert (
        get_query_plan(landing.check_payment_csv_keys(spark, sample_dir)).count(
            "split("
        )
        == 1
    )


def test_small_batch_merge_does_not_shuffle_fact_table(spark, larger_sample_dir):
    fact_df, batch_df = (
        table(spark, larger_sample_dir, name)
        for name in ("stage_payment", "stage_payment_tmp")
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": str(
                2 * estimate_size_bytes(batch_df)
            )
        },
    ):
        merged_df = merge(fact_df, batch_df, PAYMENT.key, UPSERT)
        assert "BroadcastHashJoin LeftOuter" in get_query_plan(merged_df)
        assert "FullOuter" not in get_query_plan(merged_df)
        assert_matches_sql(merged_df, merges_sql.UPSERTED_FACT, larger_sample_dir)


@contextmanager
def shuffle_meter(spark):
    """Yield a list that is populated on exit with the shuffle write bytes of each stage run in the block."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid.uuid4().hex
    shuffle_bytes = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield shuffle_bytes
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = map(
        sc._jsc.sc().statusStore().lastStageAttempt,
        filter(tracker.getStageInfo, stage_ids),
    )
    shuffle_bytes += [attempt.shuffleWriteBytes() for attempt in attempts]


@pytest.mark.parametrize("adopted", [True, False])
@pytest.mark.parametrize(
    "rule",
    [UPSERT_WHOLE_ROWS, window_sync_rule(MARCH, "payment_date")],
    ids=["upsert", "window"],
)
def test_large_batch_merge_shuffles_only_keys_of_other_months(
    spark, bare_warehouse, tmp_path, rule, adopted
):
    spec = MONTHLY_PAYMENT.without_columns(*PAYMENT.value_names[:-1]).with_columns(
        ColumnSpec("note", "string")
    )

    def build_payments(ids_df, month_offset, version):
        payment_date = F.add_months(F.lit("2005-04-15"), month_offset.cast("int")).cast(
            "timestamp_ntz"
        )
        note = F.concat(
            *(
                F.sha2(F.concat_ws(" ", "id", F.lit(version), F.lit(part)), 512)
                for part in range(8)
            )
        )
        return ids_df.select(
            F.col("id").alias("payment_id"),
            payment_date.alias("payment_date"),
            note.alias("note"),
        )

    history_df = materialize(
        build_payments(spark.range(12_000), F.col("id") / 500, "old"),
        str(tmp_path / "history"),
    )
    # The batch holds all March rows, some new rows, and one row per earlier month whose date has moved into March.
    batch_df = materialize(
        build_payments(
            spark.range(12_100).where("id >= 11500 OR id % 500 = 0"), F.lit(23), "new"
        )
    )
    bare_warehouse.provision({FACT: spec}, existing={FACT: str(tmp_path / "history")})
    if not adopted:
        compact_table(bare_warehouse, FACT)

    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}
    ), shuffle_meter(spark) as shuffle_bytes:
        assert merge_into(bare_warehouse, FACT, batch_df, rule).counts == {
            "inserted": 100,
            "updated": 523,
            "deleted": 0,
        }
    assert 0 < sum(shuffle_bytes) < estimate_size_bytes(history_df) / 3
    expected_df = (
        history_df.join(batch_df, "payment_id", "left_anti")
        .union(batch_df)
        .withColumn("month", F.trunc("payment_date", "MM"))
    )
    assert collect_sorted_rows(
        bare_warehouse.read_with_month(FACT)
    ) == collect_sorted_rows(expected_df)


def test_files_per_month_do_not_grow_with_task_count(spark, warehouse, sample_dir):
    replace_table(
        warehouse,
        FACT,
        table(spark, sample_dir, "payment").repartition(16, "payment_id").distinct(),
    )
    assert set(
        Counter(
            Path(path).parent for path in warehouse.read(FACT).inputFiles()
        ).values()
    ) == {1}


def test_get_latest_per_key_avoids_sort(spark, sample_dir):
    operator_counts = count_plan_operators(
        get_latest_per_key(
            table(spark, sample_dir, "payment_extract"),
            PAYMENT.key,
            lambda row: row.extract_id,
        )
    )
    assert (operator_counts["HashAggregate"], operator_counts["Sort"]) == (2, 0)


def test_export_is_read_back_in_one_scan_without_shuffle(
    spark, sample_dir, no_broadcast
):
    operator_counts = count_plan_operators(exports.export_actor_csv(spark, sample_dir))
    assert (operator_counts["Scan"], operator_counts["Exchange"]) == (1, 0)


def test_bucket_count_scales_with_size_and_is_capped(spark):
    assert [
        estimate_bucket_count(spark.range(size_bytes // 8))
        for size_bytes in (4 << 40, 1 << 60)
    ] == [4096, 100_000]


def test_bucketed_tables_merge_without_shuffle(spark, sample_dir, no_broadcast):
    warehouse = create_scratch_warehouse(
        spark, sample_dir, specs=build_warehouse_tables(buckets=5)
    )
    for table_name in (BATCH, FACT):
        compact_table(warehouse, table_name)
    assert not count_plan_operators(
        merge(warehouse.read(FACT), warehouse.read(BATCH), PAYMENT.key, UPSERT)
    )["Exchange"]
    merge_tables(warehouse, FACT, BATCH, UPSERT)
    files_per_month = Counter(
        Path(path).parent for path in warehouse.read(FACT).inputFiles()
    )
    assert set(files_per_month.values()) == {5}


def create_skewed_df(spark, num_rows: int, hot_key):
    """Return a DataFrame in which a third of the rows are exact duplicates with the key ``hot_key``."""
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id") % 1000)
    return spark.range(num_rows, numPartitions=64).select(key.alias("key"))


def get_max_partition_share(df) -> float:
    partition_sizes = [
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("hot", [7, None])
def test_lookup_join_mitigates_skew_on_either_side(spark, no_broadcast, hot):
    large_df = create_skewed_df(spark, 60_000, hot)
    small_df = create_skewed_df(spark, 3000, hot).distinct()
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert get_max_partition_share(large_df.repartition("key")) > 1 / 3
        assert get_max_partition_share(lookup_join(large_df, small_df, ["key"])) < 0.2
        assert get_max_partition_share(lookup_join(small_df, large_df, ["key"])) < 0.2


def test_lookup_join_mitigates_skew_from_rare_key_with_high_fanout(spark, no_broadcast):
    left_df = spark.range(60_000).selectExpr("id", "if(id % 200 = 0, NULL, id) AS key")
    lookup_df = spark.range(60_000).selectExpr("if(id % 300 = 0, NULL, id) AS key")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert get_max_partition_share(lookup_join(left_df, lookup_df, ["key"])) < 0.2


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("nulls_match", [True, False])
def test_salting_does_not_change_join_results(spark, no_broadcast, how, nulls_match):
    left_df = spark.range(300).selectExpr(
        "id AS a", "CAST(nullif(if(id % 2 = 0, 1, id % 9), 3) AS int) AS key"
    )
    lookup_df = spark.range(60).selectExpr(
        "nullif(if(id % 4 > 0, 2, id % 7), 3) AS key", "id AS b"
    )
    lookup_rows = lookup_df.collect()
    expected = Counter()
    for a, key in left_df.collect():
        matches = [
            b
            for lookup_key, b in lookup_rows
            if lookup_key == key and (nulls_match or key is not None)
        ]
        expected.update((a, key, b) for b in matches or [None] * (how == "left"))
    assert (
        Counter(
            map(
                tuple,
                lookup_join(left_df, lookup_df, ["key"], how, nulls_match).collect(),
            )
        )
        == expected
    )


def test_repartition_small_input_skips_large_and_tiny_inputs(spark):
    assert not count_plan_operators(repartition_small_input(spark.range(10**10)))[
        "Exchange"
    ]
    assert not count_plan_operators(repartition_small_input(spark.range(10)))[
        "Exchange"
    ]


def test_scratch_uses_shared_folder_and_cleanup_removes_only_temporary_folder(
    spark, tmp_path
):
    cluster_session = spark.newSession()
    cluster_session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    cluster_session.conf.set(SHARED_FOLDER_KEY, str(tmp_path))
    assert create_scratch_folder(cluster_session).startswith(str(tmp_path))
    scratch_dir = create_scratch_folder(spark)
    assert spark.sparkContext.getCheckpointDir() is None or spark.conf.get(
        SHARED_FOLDER_KEY, None
    )
    with temporary_folder(spark) as temp_dir:
        assert Path(temp_dir.removeprefix("file:")).is_dir()
    assert not Path(temp_dir.removeprefix("file:")).exists()
    assert Path(scratch_dir.removeprefix("file:")).is_dir()
