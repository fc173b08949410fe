"""Read and write tables as UTF-8 CSV with a header row and RFC 4180 quoting.

An unquoted empty field is null and ``""`` is an empty string. Leading and trailing spaces, backslashes and line
breaks are preserved. Spark's defaults differ on each of these points and would alter values.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F

from layerload.functions.times import format_timestamp
from layerload.operators.constraints import conform_or_fail
from layerload.operators.inference import MISSING_MARKERS, with_inferred_types
from layerload.operators.records import split_fields
from layerload.schema import TableSpec, quoted
from layerload.sources.csv_records import read_records

# Spark reads each multiline CSV file in a single task, so exports are split into part files of bounded size.
_MAX_PART_BYTES = 64 << 20
DEFAULT_RECORD_BYTES = 64

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {
    "mode": "FAILFAST",
    # Without a custom null marker, "" is read as null. A random marker avoids collisions with real data.
    "nullValue": f"null-{uuid.uuid4().hex}",
    # If unset, this defaults to the NUL character, which is then dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}


def write_csv(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    fixed_fraction: bool = False,
    record_bytes: int = DEFAULT_RECORD_BYTES,
) -> int:
    """Write part files, each with a header, to a new folder and return the number of records written.

    No part file exceeds 64 MB as long as no record exceeds ``record_bytes``.
    """
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    output_df = df.withColumns(
        {
            name: format_timestamp(F.col(quoted(name)), fixed_fraction)
            for name in timestamp_cols
        }
    )
    observation = Observation()
    writer = output_df.observe(
        observation, F.count("*").alias("records")
    ).write.options(**_DIALECT, lineSep="\n")
    writer.option(
        "maxRecordsPerFile", max(_MAX_PART_BYTES // record_bytes, 1)
    ).partitionBy(*partition_by).csv(folder)
    return observation.get["records"]


def _build_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    return spark.read.options(**_DIALECT, **_READ_OPTIONS, multiLine=multiline)


def read_header(spark: SparkSession, path: str) -> list[str]:
    return _build_reader(spark, multiline=False).csv(path).columns


def read_fields(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    multiline: bool = True,
    split_files: bool = False,
) -> DataFrame:
    """Read well-formed CSV files as strings, mapping fields to ``columns`` by position.

    Spark's parser suits data already split into part files, such as exports: it reads each ``multiline`` file in one
    task, skips blank lines and tolerates stray quotes. With ``split_files``, each file is read in parallel and quoting
    is strict.

    A record with the wrong number of fields fails the job. To report or quarantine malformed records instead, use
    ``read_records``.
    """
    if split_files:
        parsed_df = split_fields(read_records(spark, path, multiline), columns)
        error = F.raise_error(
            F.concat_ws(" ", F.lit("malformed CSV record:"), "csv_text")
        )
        return parsed_df.filter(
            F.when(F.col("well_formed"), True).otherwise(error)
        ).drop("csv_text", "well_formed")
    schema = ", ".join(f"{quoted(name)} string" for name in columns)
    return _build_reader(spark, multiline).schema(schema).csv(path)


def read_with_declared_schema(
    spark: SparkSession, path: str, spec: TableSpec
) -> DataFrame:
    """Read CSV files using ``spec``, mapping columns by position. A value that violates the spec fails the job."""
    return conform_or_fail(read_fields(spark, path, spec.names, spec.has_text), spec)


def read_with_inferred_schema[Stored](
    spark: SparkSession,
    path: str,
    expected_types: Mapping[str, str] | None = None,
    null_markers: Collection[str] = MISSING_MARKERS,
    multiline: bool = True,
    split_files: bool = False,
    store: Callable[[DataFrame], Stored] | None = None,
) -> DataFrame | Stored:
    """Read CSV files, taking column names from the header and inferring types; see ``with_inferred_types``."""
    raw_df = read_fields(spark, path, read_header(spark, path), multiline, split_files)
    return with_inferred_types(raw_df, expected_types, null_markers, store)
