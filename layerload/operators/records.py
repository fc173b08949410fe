"""Validate raw CSV records against a table spec.

The input has one row per record, with the raw text in ``csv_text``. Other columns, such as ``record_id`` and
``delivery_no``, are passed through. Fields map to the table's columns by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerload.functions.conversion import cast_to_spec, syntax_of
from layerload.functions.csv_text import is_plain, split_record
from layerload.functions.evaluation import evaluate_columns_once, evaluate_once
from layerload.operators.constraints import FAULTS_COLUMN, conform, format_faults
from layerload.schema import TableSpec, quoted

MALFORMED = "*:malformed"
LOADED = "loaded"
INVALID = "invalid"
REPEATED_KEY = "repeated_key"


def split_fields(
    records: DataFrame, column_names: Sequence[str], fast_path: Column | None = None
) -> DataFrame:
    """Add one string column per name and a ``well_formed`` flag. All fields of a malformed record are null."""
    text, fields = F.col("csv_text"), F.col("_fields")
    fast_path = (
        is_plain(text, [None] * len(column_names)) if fast_path is None else fast_path
    )
    field_cols = [
        F.get(fields, position).alias(name)
        for position, name in enumerate(column_names)
    ]
    split_df = records.withColumn(
        "_fields", evaluate_once(split_record(text, len(column_names), fast_path))
    )
    return split_df.select(
        *records.columns, fields.isNotNull().alias("well_formed"), *field_cols
    )


def validate_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the typed columns and ``reason``, which lists a record's validation errors or is null if it is valid.

    As a fast path, a single regex checks quoting and syntax. Only non-matching records are checked field by field.
    """
    flagged_df = records.withColumn(
        "_plain", is_plain(F.col("csv_text"), list(map(syntax_of, spec.types.values())))
    )
    fast_path = F.col("_plain")
    conformed_df = conform(
        split_fields(flagged_df, spec.names, fast_path),
        spec,
        [*records.columns, "well_formed"],
        fast_path,
    )
    reason = F.when(F.col("well_formed"), format_faults(spec)).otherwise(MALFORMED)
    validated_df = evaluate_columns_once(
        conformed_df.withColumn("reason", reason).drop(FAULTS_COLUMN, "well_formed")
    )
    return validated_df.withColumn(
        "reason", F.when(F.col("reason") != "", F.col("reason"))
    )


def find_field_errors(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per invalid field, with ``column_name`` and ``fault``. Malformed records use column ``*``."""
    errors = F.explode(F.str_to_map("reason", F.lit(";"), F.lit(":"))).alias(
        "column_name", "fault"
    )
    return validate_records(records, spec).select(*records.columns, errors)


def repeated_keys(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Find duplicate keys within each delivery. Keys are compared after casting, so ``7`` and ``+07`` are equal.

    ``distinct_texts`` is 1 for exact duplicates and higher for conflicting records. Errors in non-key columns are
    ignored, and records without a parseable key are skipped.
    """
    key_cols = [
        cast_to_spec(F.col(c.name), "string", c).alias(c.name)
        for c in spec.columns
        if c.name in spec.key
    ]
    keyed_df = evaluate_columns_once(
        split_fields(records, spec.names).select(
            "delivery_no", "record_id", "csv_text", *key_cols
        )
    )
    grouped = keyed_df.dropna(subset=list(spec.key)).groupBy("delivery_no", *spec.key)
    return grouped.agg(
        F.count("*").alias("records"),
        F.count_distinct("csv_text").alias("distinct_texts"),
        F.min("record_id").alias("first_record_id"),
    ).filter(F.col("records") > 1)


def get_first_valid_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the typed values of the valid record with the lowest ``record_id`` for each delivery and key."""
    valid_df = validate_records(records, spec).filter(F.col("reason").isNull())
    first_values = [
        F.min_by(quoted(name), "record_id").alias(name) for name in spec.value_names
    ]
    deduped_df = valid_df.groupBy("delivery_no", *spec.key).agg(
        F.min("record_id").alias("record_id"), *first_values
    )
    return deduped_df.select("record_id", "delivery_no", *map(quoted, spec.names))


def get_rejected_records(
    records: DataFrame, loaded_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the records not in ``loaded_df``, with raw text, ``status``, ``reason`` and, if valid, typed values.

    The anti-join uses the unique ``record_id``, so a heavily duplicated key does not cause skew, and only
    the rejected records are parsed again.
    """
    validated_df = validate_records(
        records.join(loaded_df.select("record_id"), "record_id", "left_anti"), spec
    )
    is_valid = F.col("reason").isNull()
    return validated_df.select(
        "record_id",
        "delivery_no",
        F.when(is_valid, REPEATED_KEY).otherwise(INVALID).alias("status"),
        F.coalesce("reason", F.lit(REPEATED_KEY)).alias("reason"),
        "csv_text",
        *(F.when(is_valid, F.col(quoted(name))).alias(name) for name in spec.names),
    )
