"""Test helpers for comparing results and building small tables."""

from __future__ import annotations

import io
import math
import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from threading import Event

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from layerload.schema import TableSpec

_ARROW_TYPES = {
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(5,2)": pa.decimal128(5, 2),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def payment(
    payment_id, customer=1, staff=1, rental=1, amount="1.00", time="2007-03-15 12:00:00"
) -> tuple:
    return (
        payment_id,
        customer,
        staff,
        rental,
        amount and Decimal(amount),
        time and at(time),
    )


def create_arrow_table(rows, spec: TableSpec) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in spec.types.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(spec.names, row, strict=True)) for row in rows], schema
    )


def create_dataframe(spark, rows, spec: TableSpec):
    return spark.createDataFrame(create_arrow_table(rows, spec), spec.ddl)


def write_parquet(path: Path, rows, spec: TableSpec) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, spec), path)


def collect_sorted_rows(df) -> list[tuple]:
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def settings(spark, values: dict):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def run_sql(sql: str, data_dir) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in a directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _get_non_float_key(row) -> tuple:
    return tuple(
        tuple(v) if isinstance(v, list) else float if isinstance(v, float) else v
        for v in row
    )


def _group_floats_by_key(rows) -> dict:
    grouped: dict = {}
    for row in rows:
        grouped.setdefault(_get_non_float_key(row), []).append(
            [value for value in row if isinstance(value, float)]
        )
    return {
        key: [value for floats in sorted(group) for value in floats]
        for key, group in grouped.items()
    }


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point error due to summation order."""
    actual_counts = Counter(map(_get_non_float_key, actual))
    expected_counts = Counter(map(_get_non_float_key, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} lacking: {missing[:3]}"
    expected_floats = _group_floats_by_key(expected)
    for key, values in _group_floats_by_key(actual).items():
        for value, expected_value in zip(values, expected_floats[key], strict=True):
            assert math.isclose(
                value, expected_value, rel_tol=1e-11, abs_tol=1e-9
            ) or repr(value) == repr(expected_value), key


def assert_matches_sql(df, sql: str, data_dir) -> int:
    """Assert that the column names and rows match the DuckDB query result, and return the row count."""
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert df.columns == expected_columns
    assert_same_rows(df.collect(), expected_rows)
    return len(expected_rows)


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid.uuid4().hex
    stage_metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stage_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stage_metrics += map(
        sc._jsc.sc().statusStore().lastStageAttempt,
        filter(tracker.getStageInfo, stage_ids),
    )


def reference_merge(
    target: list[tuple], source: list[tuple], delete: bool
) -> list[tuple]:
    """Upsert rows keyed on the first column, updating only the first differing column of each matched row."""
    target_by_key = {row[0]: row for row in target}
    result = {} if delete else dict(target_by_key)
    for source_row in source:
        row = list(target_by_key.get(source_row[0], source_row))
        for position, value in enumerate(source_row):
            if row[position] != value:
                row[position] = value
                break
        result[source_row[0]] = tuple(row)
    return sort_rows(result.values())


def reference_incremental_load(
    batch: list[tuple], fact: list[tuple], loads: list[list[tuple]]
) -> tuple[list, list]:
    """Merge each load into the batch table and then the fact table, and return the final rows of both."""
    for landing in loads:
        batch = reference_merge(batch, landing, delete=True)
        fact = reference_merge(fact, batch, delete=False)
    return sort_rows(batch), sort_rows(fact)


@contextmanager
def losing_map_output(spark):
    """Force stage retries by simulating worker loss whenever a new shuffle has map output."""
    jvm_context = spark.sparkContext._jsc.sc()
    stop_event = Event()
    tracker = jvm_context.env().mapOutputTracker()
    host = jvm_context.env().blockManager().blockManagerId().host()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    existing_ids, lost_ids = get_shuffle_ids(), set()

    def simulate_worker_loss() -> None:
        while not stop_event.wait(0.005):
            if written_ids := set(
                filter(
                    tracker.getNumAvailableOutputs,
                    get_shuffle_ids() - existing_ids - lost_ids,
                )
            ):
                jvm_context.dagScheduler().workerRemoved(
                    "local", host, "lost on purpose"
                )
                lost_ids.update(written_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(simulate_worker_loss)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
    assert lost_ids, "nothing was shuffled, so nothing was lost"
