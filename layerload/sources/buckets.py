"""Read and write Parquet files bucketed by key, so joins and aggregations on the key avoid a shuffle.

Spark tracks bucketing only in its catalog, so both functions temporarily register the files as an external table.
Dropping that table does not delete the files.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from layerload.schema import TableSpec, quoted, quote_sql_string


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"layerload_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_buckets(
    spark: SparkSession, writer: DataFrameWriter, folder: str, spec: TableSpec
) -> None:
    """Write bucketed Parquet files to a new folder.

    Each task writes one file per bucket present in its input, so repartition by key first.
    """
    with _temp_table_name(spark) as name:
        writer.bucketBy(spec.buckets, *spec.key).sortBy(*spec.key).saveAsTable(
            name, format="parquet", path=folder
        )


def read_buckets(
    spark: SparkSession, folders: Sequence[str], spec: TableSpec
) -> DataFrame:
    """Read bucketed folders in a single scan with one task per bucket."""
    parent = os.path.commonprefix(folders).rpartition("/")[0]
    pattern = f"{parent}/{{{','.join(folder.removeprefix(f'{parent}/') for folder in folders)}}}"
    bucketing = (
        f"CLUSTERED BY ({', '.join(map(quoted, spec.key))}) INTO {spec.buckets} BUCKETS"
    )
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({spec.ddl}) USING parquet {bucketing} LOCATION {quote_sql_string(pattern)}"
        )
        return spark.table(name)
