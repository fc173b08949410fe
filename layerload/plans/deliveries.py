"""Load raw CSV deliveries, either accepting or rejecting each as a whole, or quarantining bad records.

``records`` has ``delivery_no`` and ``csv_text``, whether it comes from files or from an archive table. All pending
deliveries are parsed in one Spark job and validated in a second. Accepting a delivery publishes its folder without
a rewrite, unless the table is partitioned by month or bucketed.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerload.functions.values import exact_sum
from layerload.operators.records import (
    get_first_valid_records,
    get_rejected_records,
    validate_records,
)
from layerload.plans.table_writes import (
    repartition_for_table,
    raise_on_violations,
    write_prepartitioned,
)
from layerload.schema import ColumnSpec, TableSpec
from layerload.sources import files
from layerload.sources.csv_records import read_records
from layerload.sources.warehouse import Segment, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Delivery:
    """A delivery's typed rows, staged but not yet published, and its validation results."""

    number: int
    segment: Segment
    records: int
    invalid_records: int
    repeated_keys: int
    amount_total: Decimal
    miscounted_records: int = 0
    known_keys: int = 0

    @property
    def faults(self) -> dict[str, int]:
        counts = {
            "invalid records": self.invalid_records,
            "repeated keys": self.repeated_keys,
            "records more or fewer than were sent": self.miscounted_records,
            "keys already stored": self.known_keys,
        }
        return {violation: count for violation, count in counts.items() if count}

    @property
    def accepted(self) -> bool:
        return not self.faults

    def report(self, table: str) -> None:
        if self.accepted:
            logger.info(
                "delivery %s for %s is sound: %s records",
                self.number,
                table,
                self.records,
            )
        else:
            logger.warning(
                "delivery %s for %s is rejected: %s", self.number, table, self.faults
            )


@dataclass(frozen=True)
class Receipt:
    """A delivery's load result, with the table's row count and total amount after it was accepted or rejected."""

    delivery: Delivery
    table_rows: int
    table_amount: Decimal | None = None


def _sum_amount(amount: str | None) -> Column:
    return exact_sum(F.col(amount)) if amount else F.lit(0)


def validate_deliveries(
    warehouse: Warehouse,
    table: str,
    records: DataFrame,
    sent: Mapping[int, int] | None = None,
    amount: str | None = None,
) -> list[Delivery]:
    """Parse, stage and validate all deliveries for a table, and return them sorted by delivery number.

    ``sent`` maps delivery numbers to expected record counts, where known. ``amount`` names a column to sum.
    """
    spec = warehouse.spec(table)
    folder = warehouse.new_folder(table)
    validated_df = validate_records(
        records.select("delivery_no", "csv_text"), spec
    ).drop("csv_text")
    validated_df.write.partitionBy("delivery_no").parquet(folder)

    staged_df = warehouse.spark.read.schema(
        f"{spec.ddl}, reason string, delivery_no int"
    ).parquet(folder)
    per_key_df = staged_df.groupBy("delivery_no", *spec.key).agg(
        F.count("*").alias("records"),
        F.count("reason").alias("invalid"),
        _sum_amount(amount).alias("amount"),
    )
    is_duplicate = (F.col("records") - F.col("invalid") > 1) & bool(spec.key)
    per_delivery_df = per_key_df.groupBy("delivery_no").agg(
        F.sum("records"),
        F.sum("invalid"),
        F.count_if(is_duplicate),
        exact_sum(F.col("amount")),
    )
    sent = sent or {}
    delivery_stats = dict.fromkeys(sent, (0, 0, 0, Decimal(0))) | {
        row[0]: row[1:] for row in per_delivery_df.collect()
    }
    return [
        Delivery(
            number,
            Segment(f"{folder}/delivery_no={number}"),
            count,
            *stats,
            abs(sent.get(number, count) - count),
        )
        for number, (count, *stats) in sorted(delivery_stats.items())
    ]


def apply_table_layout(
    warehouse: Warehouse, table: str, segment: Segment
) -> list[Segment]:
    """Rewrite an accepted delivery's segment to match the table's monthly partitioning and bucketing, if any."""
    spec = warehouse.spec(table)
    if not (spec.monthly_by or spec.buckets):
        return [segment]
    partitioned_df = repartition_for_table(
        warehouse.read_segments([segment], spec), spec
    )
    return write_prepartitioned(partitioned_df, warehouse.new_folder(table), spec)


def _count_rows(warehouse: Warehouse, table: str) -> int:
    return warehouse.read(table).count() if warehouse.segments(table) else 0


def land_deliveries(
    warehouse: Warehouse,
    table: str,
    records: DataFrame,
    sent: Mapping[int, int] | None = None,
) -> list[Receipt]:
    """Overwrite the table with each valid delivery in order.

    A single invalid record or duplicate key rejects the whole delivery and leaves the table unchanged.
    """
    row_count = _count_rows(warehouse, table)
    receipts = []
    for delivery in validate_deliveries(warehouse, table, records, sent):
        delivery.report(table)
        if delivery.accepted:
            warehouse.publish(
                table, apply_table_layout(warehouse, table, delivery.segment)
            )
            row_count = delivery.records
        receipts.append(Receipt(delivery, row_count))
    return receipts


def _count_overlapping_keys(
    warehouse: Warehouse, table: str, deliveries: Sequence[Delivery]
) -> Counter:
    """Count the keys each valid delivery shares with each earlier one and with the table (``None``), in one pass."""
    spec = warehouse.spec(table)
    folders = [delivery.segment.folder for delivery in deliveries if delivery.accepted]
    if not spec.key or len(folders) + bool(warehouse.segments(table)) < 2:
        return Counter()
    reader = warehouse.spark.read.schema(f"{spec.ddl}, delivery_no int")
    staged_df = reader.option("basePath", folders[0].rpartition("/")[0]).parquet(
        *folders
    )
    combined_df = staged_df.unionByName(warehouse.read(table), allowMissingColumns=True)
    key_sources_df = combined_df.groupBy(*spec.key).agg(
        F.sort_array(F.collect_list(F.struct("delivery_no"))).alias("holders")
    )
    overlaps_df = (
        key_sources_df.filter(F.size("holders") > 1)
        .groupBy(F.col("holders.delivery_no").alias("numbers"))
        .count()
        .select("*", F.posexplode("numbers").alias("place", "later"))
        .withColumn("earlier", F.explode(F.slice("numbers", 1, F.col("place"))))
        .groupBy("earlier", "later")
        .sum("count")
    )
    return Counter(
        {(earlier, later): count for earlier, later, count in overlaps_df.collect()}
    )


def append_deliveries(
    warehouse: Warehouse,
    table: str,
    records: DataFrame,
    sent: Mapping[int, int] | None = None,
    amount: str | None = None,
) -> list[Receipt]:
    """Append each valid delivery in order, rejecting any that contains a key already in the table."""
    row_count = 0
    total_amount = Decimal(0)
    receipts = []
    loaded_nos = [None]
    if warehouse.segments(table):
        row_count, total_amount = (
            warehouse.read(table).agg(F.count("*"), _sum_amount(amount)).collect()[0]
        )
    deliveries = validate_deliveries(warehouse, table, records, sent, amount)
    overlaps = _count_overlapping_keys(warehouse, table, deliveries)
    for candidate in deliveries:
        delivery = replace(
            candidate,
            known_keys=sum(
                overlaps[earlier, candidate.number] for earlier in loaded_nos
            ),
        )
        delivery.report(table)
        if delivery.accepted:
            warehouse.publish(
                table,
                warehouse.segments(table)
                + apply_table_layout(warehouse, table, delivery.segment),
            )
            row_count = row_count + delivery.records
            total_amount = total_amount + delivery.amount_total
            loaded_nos.append(delivery.number)
        receipts.append(Receipt(delivery, row_count, total_amount))
    return receipts


def load_file(
    warehouse: Warehouse, table: str, path: str, append: bool = False
) -> Receipt:
    """Load a CSV file or part-file folder, with headers, as one delivery. Raise ``ConstraintError`` if rejected."""
    spec = warehouse.spec(table)
    records = read_records(warehouse.spark, path, spec.has_text, spec.most_lines)
    load_fn = append_deliveries if append else land_deliveries
    receipts = load_fn(warehouse, table, records.withColumn("delivery_no", F.lit(1)))
    if not receipts:
        if not append:
            warehouse.publish(table, [])
        return Receipt(
            Delivery(1, Segment(path), 0, 0, 0, Decimal(0)),
            _count_rows(warehouse, table),
        )
    raise_on_violations(f"{path} for {table}", receipts[0].delivery.faults)
    return receipts[0]


_LINEAGE_COLUMNS = (
    ColumnSpec("record_id", "bigint", required=True),
    ColumnSpec("delivery_no", "int", required=True),
)


def build_loaded_spec(spec: TableSpec) -> TableSpec:
    """Build the spec for a multi-delivery table, with lineage columns that identify each row's source record."""
    return TableSpec(_LINEAGE_COLUMNS + spec.columns, key=("delivery_no", *spec.key))


def build_quarantine_spec(spec: TableSpec) -> TableSpec:
    """Build the spec for rejected records: rejection reason, raw text and typed values for otherwise valid records."""
    rejection_cols = tuple(
        ColumnSpec(name, "string") for name in ("status", "reason", "csv_text")
    )
    return TableSpec(
        _LINEAGE_COLUMNS
        + rejection_cols
        + tuple(replace(column, required=False) for column in spec.columns)
    )


def land_with_quarantine(
    warehouse: Warehouse,
    table: str,
    quarantine_table: str,
    records: DataFrame,
    spec: TableSpec,
) -> None:
    """Overwrite ``table`` with the accepted records of all deliveries and ``quarantine_table`` with the rest.

    ``records`` must also have ``record_id``. Valid records are deduplicated by delivery and key, keeping the first.
    Every record is written to exactly one of the two tables. Loaded rows are partitioned by delivery.
    """
    loaded_folder = warehouse.new_folder(table)
    rejected_folder = warehouse.new_folder(quarantine_table)
    loaded_df = get_first_valid_records(records, spec).withColumn(
        "delivery", F.col("delivery_no")
    )
    loaded_df.write.partitionBy("delivery").parquet(loaded_folder)
    partition_folders = files.list_partition_folders(
        warehouse.spark, loaded_folder, "delivery"
    ).values()
    with warehouse.atomically():
        warehouse.publish(
            table, map(Segment, partition_folders), build_loaded_spec(spec)
        )
        get_rejected_records(records, warehouse.read(table), spec).write.parquet(
            rejected_folder
        )
        warehouse.publish(
            quarantine_table, [Segment(rejected_folder)], build_quarantine_spec(spec)
        )
