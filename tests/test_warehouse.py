"""The warehouse commits atomically, persists its table specs, and never modifies external files."""

from pathlib import Path

import pytest

from layerload.errors import ConcurrentWriteError, UnknownTableError
from layerload.model import (
    ACTOR,
    BATCH,
    FACT,
    MONTHLY_PAYMENT,
    PAYMENT,
    WAREHOUSE_TABLES,
)
from layerload.operators.merge import UPSERT
from layerload.plans.table_merges import merge_into
from layerload.plans.table_writes import replace_table
from layerload.schema import ColumnSpec, TableSpec
from layerload.sources.warehouse import Warehouse
from tests.helpers import create_dataframe, payment, collect_sorted_rows, write_parquet


def write_payments(warehouse, table, *payment_ids):
    replace_table(
        warehouse,
        table,
        create_dataframe(warehouse.spark, map(payment, payment_ids), PAYMENT),
    )


def ids(warehouse, table):
    return [row[0] for row in collect_sorted_rows(warehouse.read(table))]


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def test_provisioning_is_idempotent(warehouse):
    write_payments(warehouse, FACT, 1)
    version = warehouse.version
    assert warehouse.provision({**WAREHOUSE_TABLES, FACT: ACTOR}) == []
    reopened = reopen_warehouse(warehouse)
    assert (reopened.version, reopened.layers, ids(reopened, FACT)) == (
        version,
        ["landing", "stage"],
        [1],
    )
    assert {
        table: reopened.spec(table) for table in reopened.tables
    } == WAREHOUSE_TABLES


def test_transaction_is_invisible_to_other_readers_until_commit(warehouse):
    with warehouse.atomically():
        write_payments(warehouse, BATCH, 1)
        write_payments(warehouse, FACT, 2)
        warehouse.set_mark("job", "done")
        assert ids(warehouse, BATCH) == [1]
        assert (
            ids(reopen_warehouse(warehouse), BATCH),
            reopen_warehouse(warehouse).mark("job"),
        ) == ([], None)
    reader = reopen_warehouse(warehouse)
    assert (ids(reader, BATCH), ids(reader, FACT), reader.mark("job")) == (
        [1],
        [2],
        "done",
    )


def test_failed_transaction_rolls_back(warehouse):
    write_payments(warehouse, FACT, 1)
    with pytest.raises(KeyboardInterrupt), warehouse.atomically():
        write_payments(warehouse, FACT, 2)
        raise KeyboardInterrupt
    assert ids(warehouse, FACT) == ids(reopen_warehouse(warehouse), FACT) == [1]


def test_stale_writer_is_rejected(warehouse):
    stale_writer = reopen_warehouse(warehouse)
    write_payments(warehouse, FACT, 1)
    with pytest.raises(ConcurrentWriteError):
        write_payments(stale_writer, FACT, 2)
    stale_writer.refresh()
    assert ids(stale_writer, FACT) == [1]


def test_reader_snapshot_is_isolated_from_later_writes(warehouse):
    write_payments(warehouse, FACT, 1)
    reader = reopen_warehouse(warehouse)
    snapshot_df = warehouse.read(FACT)
    write_payments(warehouse, FACT, 2)
    assert (
        collect_sorted_rows(snapshot_df)
        == collect_sorted_rows(reader.read(FACT))
        == [payment(1)]
    )


def test_external_files_are_not_modified(spark, bare_warehouse, tmp_path):
    snapshot_path = tmp_path / "snapshot.parquet"
    write_parquet(snapshot_path, [payment(1)], PAYMENT)
    original_bytes = snapshot_path.read_bytes()
    bare_warehouse.provision({FACT: PAYMENT}, existing={FACT: str(snapshot_path)})
    merge_into(
        bare_warehouse, FACT, create_dataframe(spark, [payment(2)], PAYMENT), UPSERT
    )
    assert (ids(bare_warehouse, FACT), snapshot_path.read_bytes()) == (
        [1, 2],
        original_bytes,
    )
    assert bare_warehouse.unused_folders() == []


def test_only_superseded_folders_are_listed_as_unused(spark, bare_warehouse):
    bare_warehouse.provision({FACT: MONTHLY_PAYMENT})
    replace_table(
        bare_warehouse,
        FACT,
        create_dataframe(spark, [payment(1, time="2007-01-05"), payment(2)], PAYMENT),
    )
    _, old_march_segment = bare_warehouse.segments(FACT)
    merge_into(
        bare_warehouse, FACT, create_dataframe(spark, [payment(3)], PAYMENT), UPSERT
    )
    assert bare_warehouse.unused_folders() == []
    march_append_folder = bare_warehouse.segments(FACT)[-1].folder.rpartition("/")[0]
    merge_into(
        bare_warehouse,
        FACT,
        create_dataframe(spark, [payment(2, amount="9.00")], PAYMENT),
        UPSERT,
    )
    assert sorted(bare_warehouse.unused_folders()) == sorted(
        [old_march_segment.folder, march_append_folder]
    )
    assert Path(old_march_segment.folder.removeprefix("file:")).exists()


def test_rejects_invalid_table_names_and_specs(warehouse):
    with pytest.raises(UnknownTableError):
        warehouse.read("stage.absent")
    with pytest.raises(ValueError, match="layer.table"):
        warehouse.provision({"../outside": PAYMENT})
    with pytest.raises(ValueError, match="required"):
        TableSpec((ColumnSpec("id", "int"),), key=("id",))
