"""Read and write raw CSV records: the verbatim text of each record, excluding headers and line terminators.

Use this module to ingest untrusted files. Each file is read in parallel, regardless of its size or whether its
quoted fields span lines. A blank line outside quotes also counts as a record, and results do not depend on file or
split size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerload.functions.csv_text import has_line_break, is_well_formed, quote
from layerload.schema import TableSpec
from layerload.session import materialize

_BLANK_PATTERN = r"\A[\x00-\x20]*+\z"
_TERMINATED_RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'


def read_records(
    spark: SparkSession, path: str, multiline: bool, max_lines: int | None = None
) -> DataFrame:
    """Read CSV files with headers into ``csv_text``, plus a column for each ``name=value`` partition level.

    Set ``multiline`` if a valid record can contain a line break, i.e. if the table has string columns. A file with a
    stray or unclosed quote then falls back to one record per line, isolating the error to the offending line. The same
    fallback applies if two stray quotes enclose an entire block longer than ``max_lines``, the maximum number of lines
    in a valid record.
    """
    if multiline:
        return _reassemble_multiline_records(
            spark.read.text(path, lineSep="\n"), max_lines
        )
    # Lines never contain CR or LF, so using them as the separator and quote disables field splitting. The reader
    # still drops each header and the blank lines.
    non_blank_df = spark.read.csv(
        path, schema="csv_text string", header=True, sep="\r", quote="\n", escape="\n"
    )
    return non_blank_df.union(
        spark.read.text(path).filter(
            (F.col("value") < "!") & F.col("value").rlike(_BLANK_PATTERN)
        )
    )


def read_exported_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export's size-bounded part files into ``csv_text``, splitting each within its task to avoid a shuffle."""
    files_df = spark.read.text(folder, wholetext=True)
    records_df = files_df.select(
        F.posexplode(
            F.regexp_extract_all("value", F.lit(_TERMINATED_RECORD_PATTERN))
        ).alias("place", "csv_text")
    )
    return records_df.filter("place > 0").select("csv_text")


def _strip_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _reassemble_multiline_records(
    text_df: DataFrame, max_lines: int | None
) -> DataFrame:
    """Reassemble multiline records without scanning each file sequentially.

    Lines with an odd number of quotes alternately open and close a multiline record. A running count of these lines
    therefore determines which multiline record, if any, a line belongs to. Only file blocks that contain part of a
    multiline record are shuffled.
    """
    partition_cols = [name for name in text_df.columns if name != "value"]
    line = F.col("value")
    # Materialize once, because a second scan might split the files at different block boundaries.
    lines_df = materialize(
        text_df.select(
            *partition_cols,
            line,
            F.xxhash64("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line_no"),
            (
                (
                    F.octet_length(line)
                    - F.octet_length(F.replace(line, F.lit('"'), F.lit("")))
                )
                % 2
            ).alias("odd"),
        )
    )
    is_header = (F.col("block") == 0) & (F.col("line_no") == F.col("first_line"))
    tagged_df = lines_df.join(
        materialize(_blocks(lines_df, max_lines)), ["file", "block"]
    ).withColumn("header", is_header)

    window = (
        Window.partitionBy("file", "block")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    counted_df = tagged_df.filter("spanned").withColumn(
        "before", F.col("entry") + F.sum("odd").over(window) - F.col("odd")
    )
    is_single_line = (F.col("before") % 2 == 0) & (F.col("odd") == 0)
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line_no", "value")))[
        "value"
    ]
    reassembled_df = (
        counted_df.filter(~is_single_line)
        .groupBy(*partition_cols, "file", F.shiftright("before", 1))
        .agg(
            F.array_join(sorted_lines, "\n").alias("value"),
            F.bool_or("header").alias("header"),
        )
    )
    passthrough_df, single_line_df, multiline_df = (
        df.filter(~F.col("header")).select(
            _strip_trailing_cr(line).alias("csv_text"), *partition_cols
        )
        for df in (
            tagged_df.filter("NOT spanned"),
            counted_df.filter(is_single_line),
            reassembled_df,
        )
    )
    return passthrough_df.union(single_line_df).union(multiline_df)


def _blocks(lines_df: DataFrame, max_lines: int | None) -> DataFrame:
    """Compute the per-block metadata needed to reassemble multiline records.

    ``first_line`` is the block's first line number, ``entry`` counts the lines with an odd number of quotes in the
    file's earlier blocks, and ``spanned`` flags blocks that contain part of a multiline record.

    No block is flagged unless the file's odd-quote lines pair up and each validly opens or closes a quoted field, as
    its position requires. This avoids aggregating the lines after a stray quote into one record.
    """
    line, quote_char = F.col("value"), F.lit('"')
    transitions = F.array(
        is_well_formed(F.concat(line, quote_char)),
        is_well_formed(F.concat(quote_char, _strip_trailing_cr(line))),
    )
    odd_quote_lines = F.sort_array(
        F.collect_list(
            F.when(F.col("odd") == 1, F.struct("line_no", transitions.alias("can")))
        )
    )

    def has_valid_quoting(start_parity: int) -> Column:
        return (
            F.size(
                F.filter(
                    odd_quote_lines, lambda x, i: ~x["can"][(start_parity + i) % 2]
                )
            )
            == 0
        )

    within_line_limit = (
        F.lit(True)
        if max_lines is None
        else (F.sum("odd") > 0) | (F.count("*") <= max_lines)
    )
    validity = F.array(
        has_valid_quoting(0), has_valid_quoting(1) & within_line_limit
    ).alias("fits")
    blocks_df = lines_df.groupBy("file", "block").agg(
        F.min("line_no").alias("first_line"), F.sum("odd").alias("odd"), validity
    )
    file_window = Window.partitionBy("file")
    parity = (F.col("entry") % 2).cast("int")
    is_valid_file = F.bool_and(F.col("fits")[parity]).over(file_window) & (
        F.sum("odd").over(file_window) % 2 == 0
    )
    has_multiline = is_valid_file & (F.col("odd") + parity > 0)
    counted_df = blocks_df.withColumn(
        "entry", F.sum("odd").over(file_window.orderBy("block")) - F.col("odd")
    )
    return counted_df.select(
        "file", "block", "first_line", "entry", has_multiline.alias("spanned")
    )


def write_deliveries(
    records_df: DataFrame,
    folder: str,
    header: Sequence[str],
    records_per_file: int = 1_000_000,
) -> dict[int, int]:
    """Write archived records as CSV files with headers, partitioned by ``delivery_no``; return counts per delivery.

    A malformed record could be split or merged with adjacent records when read back. Such records are quoted in full,
    so each round-trips as a single invalid record.
    """
    text = F.col("csv_text")
    needs_quoting = (text.contains('"') | has_line_break(text)) & ~is_well_formed(text)
    counts = dict(records_df.groupBy("delivery_no").count().collect())
    num_parts = math.ceil(max(counts.values(), default=1) / records_per_file)
    lines_df = records_df.select(
        "delivery_no",
        F.pmod(F.xxhash64("record_id"), F.lit(num_parts)).alias("part"),
        "record_id",
        F.when(needs_quoting, quote(text)).otherwise(text).alias("line"),
    )
    headers_df = (
        lines_df.select("delivery_no", "part")
        .distinct()
        .withColumn("line", F.lit(",".join(header)))
    )
    (
        lines_df.unionByName(headers_df, allowMissingColumns=True)
        .repartition("delivery_no", "part")
        .sortWithinPartitions(
            "delivery_no", "part", F.col("record_id").asc_nulls_first()
        )
        .drop("record_id")
        .write.partitionBy("delivery_no", "part")
        .text(folder)
    )
    return counts


def read_deliveries(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read all ``delivery_no=N`` partitions into ``delivery_no`` and ``csv_text`` columns.

    An empty delivery is omitted from the result, so it cannot truncate a table.
    """
    records_df = read_records(spark, folder, spec.has_text, spec.most_lines)
    if "delivery_no" not in records_df.columns:
        if not records_df.isEmpty():
            raise ValueError(
                f"the files of {folder} must lie in folders named delivery_no=N"
            )
        records_df = records_df.withColumn("delivery_no", F.lit(None))
    return records_df.select(F.col("delivery_no").cast("int"), "csv_text")
