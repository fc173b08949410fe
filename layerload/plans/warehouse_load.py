"""The regular warehouse load: export any list of source tables to CSV and load them through landing into stage.

    dimension -> extract -> landing.<name> -> stage.<name>                       (full refresh)
    fact      -> extract -> landing.<name> -> stage.<name>_tmp -> stage.<name>   (sync, then upsert)

The merges are not idempotent: each execution updates one more column, so a step must not run twice by accident.
A step's output and its checkpoint are committed atomically, and a restarted run skips checkpointed steps.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerload.errors import ConstraintError, LayerloadError
from layerload.functions.times import TimeWindow
from layerload.model import ACTOR, MONTHLY_PAYMENT
from layerload.operators.merge import (
    SYNC,
    SYNC_WHOLE_ROWS,
    UPSERT,
    MergeRule,
    resolve_merge_actions,
)
from layerload.plans.table_merges import MergeResult, action_count_exprs, merge_tables
from layerload.plans.table_writes import load_table, refresh_table
from layerload.schema import TableSpec, quoted
from layerload.sources import files
from layerload.sources.csv_files import read_fields
from layerload.sources.extracts import Extract, ExtractArea, extract_name
from layerload.sources.parquet_folder import Source
from layerload.sources.warehouse import Segment, Warehouse

logger = logging.getLogger(__name__)

RETRY_WAIT_SECONDS = 300.0


@dataclass(frozen=True)
class SourceTable:
    """A source table to load. ``spec`` defines its stage table, including the key and layout.

    Only rows that match ``condition`` and fall within ``window`` (a time column and its range) are exported. With
    ``log_changes``, a run's changes to a fact table are written to ``stage.<name>_changes``.
    """

    name: str
    spec: TableSpec
    kind: Literal["dimension", "fact"]
    condition: Column | str | None = None
    window: tuple[str, TimeWindow] | None = None
    log_changes: bool = False

    def __post_init__(self):
        if self.kind not in ("dimension", "fact") or not self.spec.key:
            raise ValueError(
                f"{self.name} must be a dimension or a fact, and have a key"
            )

    @property
    def landing(self) -> str:
        return f"landing.{self.name}"

    @property
    def batch(self) -> str:
        return f"stage.{self.name}_tmp"

    @property
    def stage(self) -> str:
        return f"stage.{self.name}"

    @property
    def specs(self) -> dict[str, TableSpec]:
        """Warehouse table specs by name. Landing and batch are replaced every run, so have no month partitions."""
        transient_tables = (
            [self.landing, self.batch] if self.kind == "fact" else [self.landing]
        )
        return dict.fromkeys(transient_tables, replace(self.spec, monthly_by=None)) | {
            self.stage: self.spec
        }

    def rows(self, source: Source) -> DataFrame:
        df = (
            source.rows_in(self.name, *self.window)
            if self.window
            else source.table(self.name)
        )
        return (df if self.condition is None else df.filter(self.condition)).select(
            *map(quoted, self.spec.names)
        )


ACTOR_SOURCE = SourceTable("actor", ACTOR, "dimension")


def build_payment_source(
    window: TimeWindow, spec: TableSpec = MONTHLY_PAYMENT
) -> SourceTable:
    return SourceTable("payment", spec, "fact", window=("payment_date", window))


@dataclass(frozen=True)
class RunResult:
    """The results of a run's completed steps, plus the failed step and its error, if any."""

    receipts: Mapping[str, dict]
    failed_step: str | None = None
    error: Exception | None = None

    def raise_for_failure(self, tolerate: tuple[type[Exception], ...] = ()) -> None:
        if self.error is not None and not isinstance(self.error, tolerate):
            raise self.error


class _Step(NamedTuple):
    perform: Callable[[], dict]
    reads: str | None = None
    fills: str | None = None
    merges: bool = False


class WarehouseLoad:
    """A resumable load of ``tables`` from ``source`` into ``warehouse``, checkpointed under ``run_id``.

    ``steps`` gives the execution order: ``provision``, every ``export_<name>``, every ``land_<name>``, and then each
    dimension's ``refresh_<name>`` or each fact's ``sync_<name>`` and ``upsert_<name>``. A failed step is retried
    after ``retry_wait`` seconds. ``database`` and ``schema`` are used to name the extracts.
    """

    def __init__(
        self,
        source: Source,
        warehouse: Warehouse,
        tables: Sequence[SourceTable],
        run_id: str,
        retry_wait: float = RETRY_WAIT_SECONDS,
        database: str = "rentals",
        schema: str = "public",
    ):
        self.source = source
        self.warehouse = warehouse
        self.extracts = ExtractArea.of(warehouse)
        self._mark = f"run {run_id}"
        self._retry_wait = retry_wait
        self._extract_name = partial(extract_name, database, schema)
        self._refusals: dict[tuple, ConstraintError] = {}
        self._specs = {
            name: spec for table in tables for name, spec in table.specs.items()
        }
        if len(self._specs) < sum(len(table.specs) for table in tables):
            raise ValueError(
                "two of the listed tables would share a table of the warehouse"
            )

        self._steps = {
            "provision": _Step(lambda: {"created": warehouse.provision(self._specs)})
        }
        self._steps |= {
            f"export_{table.name}": _Step(partial(self._export, table))
            for table in tables
        }
        self._steps |= {
            f"land_{table.name}": _Step(partial(self._land, table), fills=table.landing)
            for table in tables
        }
        for table in tables:
            self._steps |= self._staging_steps(table)
        self.steps = list(self._steps)

    def _staging_steps(self, table: SourceTable) -> dict[str, _Step]:
        def refresh_dimension() -> dict:
            return {
                "rows": refresh_table(self.warehouse, table.stage, table.landing).rows
            }

        def build_merge_step(
            target: str, source: str, rule: MergeRule, change_log: str | None = None
        ) -> _Step:
            return _Step(
                lambda: merge_tables(
                    self.warehouse, target, source, rule, change_log
                ).counts,
                source,
                target,
                True,
            )

        if table.kind == "dimension":
            return {
                f"refresh_{table.name}": _Step(
                    refresh_dimension, table.landing, table.stage
                )
            }
        change_log = f"{table.stage}_changes" if table.log_changes else None
        return {
            f"sync_{table.name}": build_merge_step(table.batch, table.landing, SYNC),
            f"upsert_{table.name}": build_merge_step(
                table.stage, table.batch, UPSERT, change_log
            ),
        }

    def _export(self, table: SourceTable) -> dict:
        return asdict(
            self.extracts.export(
                self._extract_name(table.name), table.rows(self.source)
            )
        )

    def _land(self, table: SourceTable) -> dict:
        """Load this run's extract into landing, even if superseded. Use the current extract if the run exported none.

        If the files already failed validation and are unchanged, the cached error is raised without parsing them again.
        """
        export_result = self._progress()["receipts"].get(f"export_{table.name}")
        extract = (
            Extract(**export_result)
            if export_result
            else self.extracts.current(self._extract_name(table.name))
        )
        spark = self.warehouse.spark
        spec = self.warehouse.spec(table.landing)
        if self._refusals and (
            error := self._refusals.get(files.list_file_statuses(spark, extract.folder))
        ):
            raise error
        raw_df = read_fields(spark, extract.folder, spec.names, multiline=spec.has_text)
        with self.warehouse.atomically():
            try:
                row_count = load_table(self.warehouse, table.landing, raw_df).rows
            except ConstraintError as error:
                self._refusals[files.list_file_statuses(spark, extract.folder)] = error
                raise
            if row_count != extract.records:
                raise LayerloadError(
                    f"{extract.folder} was written with {extract.records} records but now has {row_count}"
                )
        return {"rows": row_count}

    def _segments(self, table: str) -> list[dict]:
        return (
            [asdict(segment) for segment in self.warehouse.segments(table)]
            if table in self.warehouse.tables
            else []
        )

    def _progress(self) -> dict:
        """Return the run's checkpoint state.

        ``receipts`` holds the results of completed steps, ``began`` the initial segments of overwritten tables, and
        ``handed`` the output segments that downstream steps have yet to read.
        """
        overwritten_tables = [
            step.fills
            for step in self._steps.values()
            if step.fills and not step.merges
        ]
        progress = self.warehouse.mark(
            self._mark, {"began": {}, "receipts": {}, "handed": {}}
        )
        return progress | {
            "began": {table: self._segments(table) for table in overwritten_tables}
            | progress["began"]
        }

    def _perform(self, name: str) -> None:
        self.warehouse.refresh()
        step = self._steps[name]
        progress = self._progress()
        if name in progress["receipts"]:
            return
        with self.warehouse.atomically():
            # Restore the step's input table, since another job may have written to it while this run was stopped.
            if step.reads in progress["handed"]:
                self.warehouse.publish(
                    step.reads,
                    (
                        Segment(**segment)
                        for segment in progress["handed"].pop(step.reads)
                    ),
                )
            progress["receipts"][name] = step.perform()
            if step.fills and any(
                other_step.reads == step.fills for other_step in self._steps.values()
            ):
                progress["handed"][step.fills] = self._segments(step.fills)
            self.warehouse.set_mark(self._mark, progress)
        logger.info("%s finished: %s", name, progress["receipts"][name])

    def run(self, steps: Sequence[str] | None = None, retries: int = 1) -> RunResult:
        """Run ``steps`` (all by default), skipping completed ones. Stop if a step exhausts its retries."""
        steps = self.steps if steps is None else steps
        if not set(steps) <= set(self.steps):
            raise ValueError(f"steps must be among {self.steps}, not {steps}")
        for step in steps:
            for retries_left in range(retries, -1, -1):
                try:
                    self._perform(step)
                    break
                except Exception as error:
                    logger.warning(
                        "%s failed with %s retries left: %s", step, retries_left, error
                    )
                    if not retries_left:
                        return RunResult(self._progress()["receipts"], step, error)
                    time.sleep(self._retry_wait)
        return RunResult(self._progress()["receipts"])

    def report(self) -> DataFrame:
        """Return each table's current ``row_count`` and its insert, update and delete counts since the run started."""
        progress = self._progress()
        write_steps = [
            name
            for name, step in self._steps.items()
            if step.fills in self.warehouse.tables
        ]
        return reduce(
            DataFrame.union, (self._report_line(name, progress) for name in write_steps)
        )

    def _report_line(self, step: str, progress: dict) -> DataFrame:
        """Build a step's report row. Only overwritten tables are diffed row by row; merges reuse recorded counts."""
        table = self._steps[step].fills
        spec = self.warehouse.spec(table)
        df = self.warehouse.read(table)
        row_count = F.count("*")
        initial_segments = [
            Segment(**segment) for segment in progress["began"].get(table, [])
        ]
        if self._steps[step].merges:
            change_counts = progress["receipts"].get(step, MergeResult().counts)
        elif initial_segments == self.warehouse.segments(table):
            change_counts = MergeResult().counts
        elif not initial_segments:
            change_counts = MergeResult().counts | {"inserted": row_count}
        else:
            df = resolve_merge_actions(
                self.warehouse.read_segments(initial_segments, spec),
                df,
                spec.key,
                SYNC_WHOLE_ROWS,
            )
            row_count, change_counts = F.count("result"), action_count_exprs()
        return df.agg(
            F.lit(table).alias("table_name"),
            row_count.alias("row_count"),
            *(
                F.lit(count).cast("bigint").alias(name)
                for name, count in change_counts.items()
            ),
        )
