"""The command line: ``python -m layerload <command> ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from layerload import model
from layerload.errors import LayerloadError
from layerload.functions.times import TimeWindow
from layerload.plans import transfers
from layerload.plans.backlog import backfill_months, replay_extracts, stage_deliveries
from layerload.plans.booking_job import BookingFiles, BookingJob
from layerload.plans.deliveries import load_file
from layerload.plans.inventory import count_table_rows
from layerload.plans.table_writes import compact_table
from layerload.plans.warehouse_load import (
    ACTOR_SOURCE,
    RETRY_WAIT_SECONDS,
    WarehouseLoad,
    build_payment_source,
)
from layerload.queries import (
    audits,
    bookings,
    databases,
    estimates,
    exports,
    landing,
    loads,
    merges,
    streams,
)
from layerload.session import build_session
from layerload.sources.csv_records import read_deliveries
from layerload.sources.database import Database
from layerload.sources.extracts import ExtractArea
from layerload.sources.parquet_folder import ParquetFolder, Source
from layerload.sources.sql import query_warehouse
from layerload.sources.warehouse import Warehouse
from layerload.streaming.jobs import JOBS, start_job

logger = logging.getLogger(__name__)

_SOURCE_HELP = "a folder of Parquet tables, or 'jdbc' for the database in the spark.layerload.jdbc.* settings"


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of ``layerload.queries`` by name."""
    return {
        name: function
        for module in (
            loads,
            merges,
            landing,
            exports,
            databases,
            audits,
            bookings,
            streams,
            estimates,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_database(spark: SparkSession) -> Database:
    database = Database.from_settings(spark, model.SOURCE_TABLES)
    if database is None:
        raise LayerloadError("spark.layerload.jdbc.url is not set")
    return database


def _get_source(spark: SparkSession, source: str) -> Source:
    return _get_database(spark) if source == "jdbc" else ParquetFolder(spark, source)


def _month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _provision(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the landing and stage tables that are absent."""
    specs = model.build_warehouse_tables(monthly=not args.flat, buckets=args.buckets)
    print(
        "created:",
        ", ".join(Warehouse(spark, args.warehouse).provision(specs)) or "nothing",
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export, land and stage the actors and one window of payments."""
    window = (
        TimeWindow.month(args.month.year, args.month.month)
        if args.month
        else TimeWindow(*args.between)
    )
    source = _get_source(spark, args.source)
    warehouse = Warehouse(spark, args.warehouse)
    load = WarehouseLoad(
        source,
        warehouse,
        [ACTOR_SOURCE, build_payment_source(window)],
        args.run_id or str(window),
        args.retry_wait,
    )
    outcome = load.run(args.steps)
    if load.warehouse.tables:
        load.report().show(truncate=False)
    outcome.raise_for_failure()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a range of months into the batch and fact tables."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.provision(model.WAREHOUSE_TABLES)
    months = backfill_months(
        warehouse,
        _get_source(spark, args.source).table("payment"),
        args.first,
        args.last,
        args.job,
    )
    print("loaded:", ", ".join(f"{month:%Y-%m}" for month in months) or "nothing")


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the archived extracts of a folder that are not loaded yet, in their logged order."""
    warehouse = Warehouse(spark, args.warehouse)
    archive = ParquetFolder(spark, args.data_dir)
    warehouse.provision(model.WAREHOUSE_TABLES)
    extract_ids = replay_extracts(
        warehouse, archive.table("payment_extract"), archive.table("extract_run")
    )
    print("loaded:", ", ".join(map(str, extract_ids)) or "nothing")


def _deliveries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take the payment files in a folder's delivery_no=N sub-folders through landing into stage."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.provision(model.WAREHOUSE_TABLES)
    for delivery in stage_deliveries(
        warehouse, read_deliveries(spark, args.folder, model.PAYMENT)
    ):
        print(
            f"delivery {delivery.number}: {delivery.records} records, {delivery.faults or 'accepted'}"
        )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current as files arrive in a folder of Parquet tables."""
    source = ParquetFolder(spark, args.data_dir)
    warehouse = Warehouse(spark, args.warehouse)
    start_job(
        args.job, source, warehouse, args.every, args.files_per_batch
    ).awaitTermination()


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a headed CSV file into a table, all or nothing."""
    receipt = load_file(
        Warehouse(spark, args.warehouse), args.table, args.csv, args.append
    )
    print(
        f"loaded {receipt.delivery.records} records; {args.table} has {receipt.table_rows} rows"
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the rows of a table that meet a condition to CSV."""
    warehouse = Warehouse(spark, args.warehouse)
    extracts = ExtractArea.of(warehouse)
    counts = transfers.export_with_source_count(
        extracts, args.table, warehouse.read(args.table), args.where
    )
    print(
        f"exported {counts.exported_rows} of {counts.source_rows} rows to {extracts.current(args.table).folder}"
    )


def _dump(spark: SparkSession, args: argparse.Namespace) -> None:
    """Dump a table of the configured database to CSV files that other tools can read by a fixed name."""
    extracts = ExtractArea(spark, args.folder)
    conditions = {args.table: args.where}
    dump = transfers.extract_tables(
        extracts, _get_database(spark), conditions, args.database, args.schema
    )[args.table]
    print(f"dumped {dump.records} rows to {dump.folder}")


def _bookings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Transform the booking files and replace the booking table."""
    warehouse = Warehouse(spark, args.warehouse)
    job = BookingJob(ExtractArea.of(warehouse))
    if args.files:
        job.transform(BookingFiles(*args.files), args.strict)
    rows = (
        job.load(_get_database(spark), args.database_table)
        if args.database_table
        else job.load(warehouse)
    )
    print(f"loaded {rows} booking records")


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL over tables written like {stage}.payment."""
    _write_or_show(query_warehouse(Warehouse(spark, args.warehouse), args.text), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job or report on a folder of Parquet tables."""
    _write_or_show(get_builtin_queries()[args.name](spark, args.data_dir), args)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the warehouse's version and its tables' row counts."""
    warehouse = Warehouse(spark, args.warehouse)
    print(f"version {warehouse.version}")
    for table, rows in count_table_rows(warehouse, warehouse.tables).items():
        print(f"{table}: {rows} rows in {len(warehouse.segments(table))} folders")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a table in files of a good size."""
    print(
        f"rewrote {compact_table(Warehouse(spark, args.warehouse), args.table).rows} rows"
    )


def _extracts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the folder that holds each extract's current files."""
    extracts = ExtractArea.of(Warehouse(spark, args.warehouse))
    for name in extracts.names():
        print(f"{name}\t{extracts.current(name).folder}")


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that a retention job may remove."""
    warehouse = Warehouse(spark, args.warehouse)
    for folder in (
        warehouse.unused_folders() + ExtractArea.of(warehouse).unused_folders()
    ):
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="layerload", description="Load and maintain a layered data warehouse."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *positional: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for name in positional:
            subparser.add_argument(
                name, help=_SOURCE_HELP if name == "source" else None
            )
        return subparser

    provision = command(_provision, "warehouse")
    provision.add_argument(
        "--flat", action="store_true", help="do not store the fact by month"
    )
    provision.add_argument(
        "--buckets", type=int, help="store the payment tables in this many key buckets"
    )

    load = command(_load, "warehouse", "source")
    window = load.add_mutually_exclusive_group(required=True)
    window.add_argument("--month", type=_month, metavar="YYYY-MM")
    window.add_argument(
        "--between", type=datetime.fromisoformat, nargs=2, metavar=("START", "END")
    )
    load.add_argument(
        "--steps",
        nargs="+",
        metavar="STEP",
        help="only these, such as export_actor or upsert_payment",
    )
    load.add_argument(
        "--retry-wait",
        type=float,
        default=RETRY_WAIT_SECONDS,
        help="seconds before a step's retry",
    )
    load.add_argument(
        "--run-id", help="defaults to the window; give a new one to load a window again"
    )

    backfill = command(_backfill, "warehouse", "source")
    backfill.add_argument("first", type=_month, help="YYYY-MM")
    backfill.add_argument("last", type=_month, help="YYYY-MM")
    backfill.add_argument(
        "--job",
        default="backfill",
        help="give a new name to load finished months again",
    )

    stream = command(_stream, "warehouse", "data_dir")
    stream.add_argument("job", choices=JOBS)
    stream.add_argument(
        "--every", help="such as '5 minutes'; omit to take what has arrived and stop"
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="work a backlog off in micro-batches of this many files",
    )

    dump = command(_dump, "folder", "table")
    dump.add_argument("--where", help="a condition in the database's own SQL")
    dump.add_argument(
        "--database", default="rentals", help="the first part of the extract's name"
    )
    dump.add_argument(
        "--schema", default="public", help="the second part of the extract's name"
    )

    command(_replay, "warehouse", "data_dir")
    command(_deliveries, "warehouse", "folder")
    command(_land, "warehouse", "table", "csv").add_argument(
        "--append", action="store_true", help="keep the old rows"
    )
    command(_export, "warehouse", "table").add_argument(
        "--where", default="true", help="a Spark SQL condition"
    )

    booking = command(_bookings, "warehouse")
    booking.add_argument(
        "--files",
        nargs=3,
        metavar=("BOOKINGS", "CLIENTS", "HOTELS"),
        help="omit to only load",
    )
    booking.add_argument(
        "--strict", action="store_true", help="stop at an unreadable date"
    )
    booking.add_argument(
        "--database-table",
        help="load into this table of the configured database instead",
    )

    query = command(_query)
    query.add_argument(
        "name",
        choices=sorted(get_builtin_queries()),
        metavar="name",
        help="%(choices)s",
    )
    query.add_argument("data_dir")
    for subparser in (query, command(_sql, "warehouse", "text")):
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="otherwise, show this many rows"
        )

    command(_status, "warehouse")
    command(_compact, "warehouse", "table")
    command(_extracts, "warehouse")
    command(_unused, "warehouse")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("layerload").setLevel(logging.INFO)
    try:
        args.action(spark or build_session(), args)
    except LayerloadError as error:
        logger.error("%s", error)
        return 1
    return 0
