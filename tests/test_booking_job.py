"""End-to-end tests for the booking job, from CSV files to warehouse table. All people and hotels are fictional."""

from pathlib import Path

import pytest

from layerload.errors import DateParseError
from layerload.model import BOOKING_RECORD, BOOKING_RECORDS
from layerload.operators.bookings import BookingRules
from layerload.plans.booking_job import (
    PROCESSED_EXTRACT,
    UNPARSEABLE_DATES_EXTRACT,
    BookingFiles,
    BookingJob,
)
from layerload.sources.csv_files import read_header, read_with_inferred_schema
from layerload.sources.extracts import Extract
from tests.helpers import collect_sorted_rows, stages_run

BOOKINGS = """client_id,booking_date,room_type,hotel_id,booking_cost,currency
1,01/02/2020,double,1,100,EUR
1,13/02/2020,NA,1,100,eur
2,,suite,1,,EUR
404,not a date,single,1,5,GBP
,2020/03/04,single,1,7,USD
"""
CLIENTS = 'client_id,age,name,type\n1,30,007,agency\n2,,"Bo, Jr.",x\n2,,"Bo, Jr.",x\n,9,Nobody,\n'
HOTELS = 'hotel_id,name,address\n1,Grand,"1 Main St\nTown"\n'

PROCESSED_RECORDS = [
    (None, "2020-03-04", "single", 1, 7.0, "USD", 9, "Nobody", None, "Grand"),
    (1, "2020-01-02", "double", 1, 80.0, "GBP", 30, "007", "agency", "Grand"),
    (1, "2020-02-13", None, 1, 100.0, "eur", 30, "007", "agency", "Grand"),
    *[(2, None, "suite", 1, None, "GBP", None, "Bo, Jr.", "x", "Grand")] * 2,
]


@pytest.fixture
def files(tmp_path):
    def write_input_files(
        bookings=BOOKINGS, clients=CLIENTS, hotels=HOTELS
    ) -> BookingFiles:
        paths = [
            tmp_path / name for name in ("bookings.csv", "clients.csv", "hotels.csv")
        ]
        for path, text in zip(paths, (bookings, clients, hotels)):
            path.write_text(text)
        return BookingFiles(*map(str, paths))

    return write_input_files


def test_job_overwrites_table_and_load_step_runs_standalone(
    extracts, bare_warehouse, files
):
    assert BookingJob(extracts).run(files(), bare_warehouse, strict=True) == 5
    processed_extract = extracts.current(PROCESSED_EXTRACT)
    assert BookingJob(extracts).load(bare_warehouse) == 5
    assert extracts.current(PROCESSED_EXTRACT) == processed_extract
    result_df = bare_warehouse.read(BOOKING_RECORDS)
    assert (result_df.dtypes, collect_sorted_rows(result_df)) == (
        list(BOOKING_RECORD.types.items()),
        PROCESSED_RECORDS,
    )
    assert (
        read_header(extracts.spark, extracts.current(UNPARSEABLE_DATES_EXTRACT).folder)
        == BOOKING_RECORD.names
    )


def test_unparseable_dates_are_quarantined_or_fail_in_strict_mode(
    spark, extracts, files
):
    job = BookingJob(extracts)
    lenient_extract = job.transform(files(BOOKINGS + "1,31/02/2020,twin,1,1,GBP\n"))
    quarantined_df = read_with_inferred_schema(
        spark, extracts.current(UNPARSEABLE_DATES_EXTRACT).folder
    )
    assert (
        lenient_extract.records,
        collect_sorted_rows(quarantined_df.select("booking_date", "room_type")),
    ) == (5, [("31/02/2020", "twin")])
    with pytest.raises(DateParseError, match="1 booking records"):
        job.transform(
            files(BOOKINGS + "1,soon,twin,1,1,GBP\n1,2021-01-01,twin,1,1,GBP\n"),
            strict=True,
        )
    assert extracts.current(PROCESSED_EXTRACT) == lenient_extract
    assert not {
        lenient_extract.folder,
        extracts.current(UNPARSEABLE_DATES_EXTRACT).folder,
    } & set(extracts.unused_folders())


def test_date_formats_and_exchange_rates_are_configurable(
    extracts, bare_warehouse, files
):
    rules = BookingRules(
        date_formats=("d/M/yyyy",), rates={"GBP": 1.25, "eur": 1}, currency="EUR"
    )
    BookingJob(extracts, rules).run(
        files(BOOKINGS + "1,5/6/2021,twin,1,8,GBP\n"), bare_warehouse
    )
    client_df = bare_warehouse.read(BOOKING_RECORDS).filter("client_id = 1")
    result_df = client_df.select("booking_date", "booking_cost", "currency")
    assert collect_sorted_rows(result_df) == [
        ("2020-02-01", 100.0, "EUR"),
        ("2020-02-13", 100.0, "EUR"),
        ("2021-06-05", 10.0, "EUR"),
    ]


def test_extra_columns_pass_through_and_dropping_unknown_column_fails(
    extracts, bare_warehouse, files
):
    inputs = files(
        clients="client_id,name,type,city\n1,A,x,Leeds\n",
        hotels="hotel_id,city,name,address\n1,York,H,a\n",
    )
    BookingJob(extracts).run(inputs, bare_warehouse)
    result_df = bare_warehouse.read(BOOKING_RECORDS)
    assert result_df.columns[6:] == [
        "client_name",
        "client_type",
        "city_x",
        "city_y",
        "hotel_name",
    ]
    assert collect_sorted_rows(result_df)[0][6:] == ("A", "x", "Leeds", "York", "H")
    with pytest.raises(ValueError, match="adress"):
        BookingJob(extracts, BookingRules(dropped=("adress",))).transform(inputs)


def test_load_reads_each_record_once(spark, extracts, bare_warehouse, files):
    job = BookingJob(extracts)
    job.transform(files(BOOKINGS + "1,2021-01-01,twin,1,1,GBP\n" * 95))
    with stages_run(spark) as stages:
        assert job.load(bare_warehouse) == 100
    assert 100 <= sum(stage.inputRecords() for stage in stages) < 110
    assert not bare_warehouse.unused_folders()


def publish_processed(extracts, *records: str) -> str:
    extract_dir = extracts.new_folder(PROCESSED_EXTRACT)
    local_dir = Path(extract_dir.removeprefix("file:"))
    local_dir.mkdir(parents=True)
    (local_dir / "part.csv").write_text(
        "".join(f"{line}\n" for line in (",".join(BOOKING_RECORD.names), *records))
    )
    return extracts.publish(
        PROCESSED_EXTRACT, Extract(extract_dir, len(records))
    ).folder


# The edge-case and malformed records below are synthetic test data.
VALID_CSV_ROW = "1,2020-01-02,double,1,80.5,GBP,30,007,agency,Grand"


@pytest.mark.parametrize(
    ("records", "other_types"),
    [
        ([], {}),
        ([",,,,,,,,,", 'NA,NA,"",NA,NA,NA, NA ,NA,NA, NA '], {}),
        (
            [
                VALID_CSV_ROW,
                VALID_CSV_ROW,
                ' +2 ,,"a\nb",007,-inf,,-0,,,',
                "9223372036854775807,,,,1e3,,,,,",
            ],
            {},
        ),
        (
            [VALID_CSV_ROW, "007,,,1,,,30.5,,,", "C2,,,1,,,,,,"],
            {"client_id": "string", "age": "double"},
        ),
        (
            ["1,,,9223372036854775808,80,,,,,"],
            {"hotel_id": "double", "booking_cost": "bigint"},
        ),
    ],
    ids=["empty", "missing", "odd and repeated", "wider", "overflow and narrower"],
)
def test_load_commits_only_the_inferred_schema(
    spark, extracts, bare_warehouse, records, other_types
):
    extract_dir = publish_processed(extracts, *records)
    assert BookingJob(extracts).load(bare_warehouse) == len(records)
    result_df = bare_warehouse.read(BOOKING_RECORDS)
    assert (dict(result_df.dtypes), bare_warehouse.version) == (
        BOOKING_RECORD.types | other_types,
        1,
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        read_with_inferred_schema(
            spark, extract_dir, BOOKING_RECORD.types, BookingRules().missing
        )
    )


def test_failed_load_preserves_previous_table(extracts, bare_warehouse, files):
    BookingJob(extracts).run(files(), bare_warehouse)
    publish_processed(extracts, VALID_CSV_ROW, "1,too,few")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        BookingJob(extracts).load(bare_warehouse)
    bare_warehouse.refresh()
    assert (
        collect_sorted_rows(bare_warehouse.read(BOOKING_RECORDS)) == PROCESSED_RECORDS
    )
