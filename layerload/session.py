"""``SparkSession`` setup, shared scratch storage and related utilities."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerload.errors import LayerloadError
from layerload.sources.files import hadoop_path

SHARED_FOLDER_KEY = "spark.checkpoint.dir"

_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The jobs work with any session; these defaults are a convenience."""
    builder = SparkSession.builder.appName("layerload").config(
        map={**_DEFAULT_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@cache
def _create_local_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='layerload-')}"


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_KEY, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise LayerloadError(
            f"set {SHARED_FOLDER_KEY} to a folder that every executor can reach"
        )
    return _create_local_folder()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder on the cluster's shared storage that is deleted when the application exits."""
    folder = f"{_get_shared_folder(spark)}/layerload-{uuid.uuid4().hex}"
    file_system, path = hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a scratch folder and delete it when the context exits."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        file_system, path = hadoop_path(spark, folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Evaluate a DataFrame once by writing it to Parquet on shared storage and reading it back.

    The result survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    folder = folder or f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as receipts or settings, without starting Python workers."""
    parsed = F.from_json(
        F.lit(json.dumps(list(rows), default=str)),
        f"array<struct<{schema}>>",
        {"mode": "FAILFAST"},
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so it can eliminate joins against it."""
    return create_small_df(spark, [], schema).limit(0)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
