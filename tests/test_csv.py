"""Tests for the CSV dialect, the splittable record reader and type inference."""

import random
from pathlib import Path

import pytest
from hypothesis import strategies as st

from layerload.errors import ConstraintError
from layerload.model import ACTOR, LANDING_ACTOR, LANDING_PAYMENT, PAYMENT, RAW_RECORDS
from layerload.plans.deliveries import validate_deliveries, land_deliveries, load_file
from layerload.queries.sql_parts import VALIDATED_ACTORS
from layerload.queries.workspace import table
from layerload.schema import ColumnSpec, TableSpec
from layerload.sources.csv_files import (
    read_with_declared_schema,
    read_fields,
    read_with_inferred_schema,
)
from layerload.sources.csv_records import (
    read_deliveries,
    read_records,
    write_deliveries,
)
from tests.awkward_tables import TEXTS
from tests.helpers import (
    at,
    create_dataframe,
    sort_rows,
    collect_sorted_rows,
    run_sql,
    settings,
)

TWO_STRING_SPEC = TableSpec((ColumnSpec("a", "string"), ColumnSpec("b", "string")))
ACTOR_HEADER = "actor_id,first_name,last_name,last_update\n"


def read_part_files(folder: str) -> list[str]:
    return [
        path.read_bytes().decode()
        for path in sorted(Path(folder.removeprefix("file:")).glob("part-*"))
    ]


def field(text: str | None) -> str:
    if text is None:
        return ""
    return (
        '"' + text.replace('"', '""') + '"'
        if text == "" or set(text) & set(',"\r\n')
        else text
    )


@pytest.fixture
def csv_file(tmp_path):
    def write_csv(text: str) -> str:
        path = tmp_path / f"file{len(list(tmp_path.iterdir()))}.csv"
        path.write_bytes(text.encode())
        return str(path)

    return write_csv


def test_export_matches_csv_dialect(spark, extracts):
    rows = [
        (1, " a ", "", at("2007-03-11 02:30:00.620")),
        (2, 'b"\n', "c\\,", None),
        (3, "NA", "é", at("2007-01-01")),
    ]
    extract = extracts.export(
        "shop.public.actor", create_dataframe(spark, rows, ACTOR).coalesce(1)
    )
    assert "/shop.public.actor.csv/" in extract.folder
    expected_body = '1, a ,"",2007-03-11 02:30:00.62\n2,"b""\n","c\\,",\n3,NA,é,2007-01-01 00:00:00\n'
    assert (extract.records, read_part_files(extract.folder)) == (
        3,
        [ACTOR_HEADER + expected_body],
    )


_TEXT_STRATEGY = (
    st.none()
    | st.text(st.sampled_from('a ,"\\\r\n\t#\x00é'), max_size=6)
    | st.text(max_size=20)
)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_file_is_read_across_partitions(spark, csv_file, line_end):
    rng = random.Random(1)
    texts = [*TEXTS, None, 'line "of" a long text\n' * 150]
    rows = [(rng.choice(texts), rng.choice(texts)) for _ in range(400)]
    records = [",".join(map(field, row)) for row in rows]
    path = csv_file(line_end.join(["a,b", *records, ""]))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert spark.read.text(path).rdd.getNumPartitions() > 30
        assert sorted(
            text for (text,) in read_records(spark, path, multiline=True).collect()
        ) == sorted(records)
        assert collect_sorted_rows(
            read_fields(spark, path, ["a", "b"], split_files=True)
        ) == sort_rows(rows)


# The stray and unclosed quotes are synthetic test data.
@pytest.mark.parametrize(
    ("first", "last"),
    [('2,"unclosed', "4,end"), ('2,5" nail', '4,3" nail'), ('2,"a', '4,"b')],
)
def test_stray_quotes_do_not_merge_lines(spark, csv_file, first, last):
    lines = ["1,ok", first, *["3,more"] * 1000, last]
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert collect_sorted_rows(
            read_records(spark, csv_file("\n".join(["a,b", *lines])), multiline=True)
        ) == list(zip(lines))


def test_paired_stray_quotes_do_not_merge_lines_beyond_declared_lengths(
    spark, csv_file
):
    lines = ['1,"Ann,Lee,', *["2,Cy,Fox,"] * 1000, '3,Bob",Ray,']
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        records_df = read_records(
            spark, csv_file(ACTOR_HEADER + "\n".join(lines)), True, ACTOR.most_lines
        )
    assert collect_sorted_rows(records_df) == list(zip(lines))


def test_valid_record_spanning_many_splits_is_read_intact(spark, csv_file):
    records = ["1,ok", '2,"' + "long\n\n" * 3000 + '"', "3,ok"]
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        path = csv_file("\n".join(['a,"two-line\nheader"', *records]))
        assert collect_sorted_rows(read_records(spark, path, multiline=True)) == list(
            zip(records)
        )


def test_load_file_overwrites_or_appends_ignoring_header_names(warehouse, csv_file):
    path = csv_file(
        'id,x,y,z\r\n1,Ann,"O""Neil\r\nJr.",2013-05-26 14:47:57.62\r\n2,"", b ,'
    )
    assert load_file(warehouse, LANDING_ACTOR, path).table_rows == 2
    expected = [
        (1, "Ann", 'O"Neil\r\nJr.', at("2013-05-26 14:47:57.62")),
        (2, "", " b ", None),
    ]
    assert collect_sorted_rows(warehouse.read(LANDING_ACTOR)) == expected
    assert (
        load_file(
            warehouse, LANDING_ACTOR, csv_file(ACTOR_HEADER + "3,c,d,\n"), append=True
        ).table_rows
        == 3
    )
    with pytest.raises(ConstraintError, match="already stored"):
        load_file(warehouse, LANDING_ACTOR, path, append=True)
    assert load_file(warehouse, LANDING_ACTOR, csv_file(ACTOR_HEADER)).table_rows == 0


# The invalid records are synthetic test data.
@pytest.mark.parametrize(
    "record",
    [
        '2,a"b,c,',
        "2,a,b",
        "2,,b,",
        "1,a,b,",
        ACTOR_HEADER.strip(),
        "",
        "  ",
        "2,a,b,\r\r",
    ],
)
def test_load_file_rejects_file_with_one_invalid_record(warehouse, csv_file, record):
    initial_version = warehouse.version
    with pytest.raises(ConstraintError):
        load_file(
            warehouse, LANDING_ACTOR, csv_file(f"{ACTOR_HEADER}1,a,b,\n{record}\n")
        )
    assert warehouse.version == initial_version


@pytest.mark.parametrize("blank", ["", "   ", "\t", "\r"])
def test_load_file_rejects_blank_record_when_schema_has_no_string_columns(
    warehouse, csv_file, blank
):
    with pytest.raises(ConstraintError) as exc_info:
        load_file(
            warehouse,
            LANDING_PAYMENT,
            csv_file(f"header\n1,1,1,1,1,2007-03-01\n{blank}\n2,1,1,1,1,2007-03-01\n"),
        )
    assert exc_info.value.violations == {"invalid records": 1}


def test_malformed_archived_records_are_not_merged_into_valid_record(
    spark, warehouse, tmp_path
):
    # The malformed records are synthetic test data.
    archive_df = create_dataframe(
        spark,
        [(1, 1, "7,Good,Row,"), (2, 2, '1,"Ann,Lee,'), (3, 2, '2,Bob",Ray,')],
        RAW_RECORDS,
    )
    sent_counts = write_deliveries(
        archive_df, folder := str(tmp_path / "deliveries"), ACTOR.names
    )
    receipts = land_deliveries(
        warehouse, LANDING_ACTOR, read_deliveries(spark, folder, ACTOR), sent_counts
    )
    assert [receipt.delivery.faults for receipt in receipts] == [
        {},
        {"invalid records": 2},
    ]
    assert collect_sorted_rows(warehouse.read(LANDING_ACTOR)) == [
        (7, "Good", "Row", None)
    ]


def test_delivery_is_rejected_on_record_count_mismatch(spark, warehouse):
    records_df = create_dataframe(spark, [(1, 1, "7,Good,Row,")], RAW_RECORDS)
    deliveries = validate_deliveries(
        warehouse, LANDING_ACTOR, records_df, sent={1: 3, 2: 5}
    )
    assert [
        (delivery.accepted, delivery.miscounted_records) for delivery in deliveries
    ] == [(False, 2), (False, 5)]


def test_restored_delivery_counts_match_archive(
    spark, warehouse, larger_sample_dir, tmp_path
):
    write_deliveries(
        table(spark, larger_sample_dir, "actor_csv"),
        folder := str(tmp_path / "deliveries"),
        ACTOR.names,
    )
    deliveries = validate_deliveries(
        warehouse, LANDING_ACTOR, read_deliveries(spark, folder, ACTOR)
    )
    counts_sql = "SELECT delivery_no, count(*), count_if(NOT valid) FROM validated GROUP BY 1 ORDER BY 1"
    _, expected = run_sql(f"WITH {VALIDATED_ACTORS} {counts_sql}", larger_sample_dir)
    assert [
        (delivery.number, delivery.records, delivery.invalid_records)
        for delivery in deliveries
    ] == expected


@pytest.mark.parametrize("record", ["1,a,b", "1,a,b,,", "1,a,b,2020", "x,a,b,"])
def test_read_with_declared_schema_fails_on_invalid_record(spark, csv_file, record):
    with pytest.raises(Exception, match="invalid row|FAILED_READ_FILE"):
        read_with_declared_schema(
            spark, csv_file(f"{ACTOR_HEADER}{record}\n"), ACTOR
        ).count()


def test_schema_inference_uses_all_values(spark, csv_file):
    path = csv_file(
        "gaps,real.no,huge,day,none,code\n1,1,1,2020-01-02,,007\nNA, 2.5e1 ,99999999999999999999,x,NA,1\n"
    )
    inferred_df = read_with_inferred_schema(spark, path)
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "double",
        "bigint",
    ]
    assert collect_sorted_rows(inferred_df) == [
        (None, 25.0, 1e20, "x", None, 1),
        (1, 1.0, 1.0, "2020-01-02", None, 7),
    ]
    hinted_df = read_with_inferred_schema(
        spark, path, {"code": "string", "none": "bigint", "real.no": "bigint"}
    )
    assert [dtype for _, dtype in hinted_df.dtypes] == [
        "bigint",
        "double",
        "double",
        "string",
        "bigint",
        "string",
    ]
