"""Small edge-case dataset covering every source table. All rows, names and malformed records are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

from layerload.model import SOURCE_TABLES
from layerload.schema import ColumnSpec, TableSpec
from tests.helpers import at, payment, write_parquet

LOWEST, HIGHEST = -(2**63), 2**63 - 1
NAN, INFINITY = float("nan"), float("inf")

_DOCUMENT_TYPES = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
SPECS = {
    **SOURCE_TABLES,
    "documents": TableSpec(
        tuple(ColumnSpec(*column) for column in _DOCUMENT_TYPES.items())
    ),
}

TEXTS = [
    *(
        "",
        " ",
        "  padded  ",
        "\t",
        "NA",
        "NULL",
        "null",
        "NaN",
        "\\N",
        "007",
        "1e3",
        "#comment",
        "plain",
    ),
    *("a,b", '"', '""', 'say "hi"', '"quoted"', "\\", 'end\\"', '",\n"'),
    *("two\nlines", "\n", "\n\n  \n", "cr\rinside", "ends\r", "both\r\nends", "\r\n"),
    *(
        "Zoë",
        "Zoe\u0308",
        "名前",
        "🎬" * 45,
        "\ufeffmark",
        "line\u2028separator",
        "x" * 45,
    ),
]

TIMES = [
    *(
        "2007-01-15 08:00:00",
        "2007-02-01 00:00:00",
        "2007-02-28 23:59:59.999999",
        "2007-03-01 00:00:00",
    ),
    *(
        "2007-03-11 02:30:00",
        "2007-03-20 10:00:00.5",
        "2007-03-31 23:59:59.000001",
        "2007-04-01 00:00:00",
    ),
    *(
        "2007-04-01 00:00:00.000001",
        "2007-05-01 00:00:00",
        "2007-05-10 00:00:10",
        "2007-06-01 00:00:00",
    ),
    *("2007-11-04 01:30:00", "2009-01-01 00:00:00", "1969-12-31 23:59:59.25"),
]

_PAYMENT_IDS = [LOWEST, -5, 0, *range(1, 160), 2**53 + 1, HIGHEST]


def make_payment_version(seed: int, sample_fraction: float) -> list[tuple]:
    """Generate a version of the payment table. Versions share most values, but any non-key columns may differ."""
    rng, rows = random.Random(seed), []
    for payment_id in _PAYMENT_IDS:
        baseline_rng = random.Random(payment_id)
        column_choices = (
            [-32768, 1, 32767],
            [1, 2],
            [LOWEST, 7],
            ["0.00", "-999.99", "999.99", "-0.05"],
            TIMES,
        )
        values = [
            (baseline_rng.choice(choices), rng.choice(choices))[rng.random() < 0.35]
            for choices in column_choices
        ]
        if rng.random() < sample_fraction:
            rows.append(payment(payment_id, *values))
    return rows


def _make_extract_rows() -> list[tuple]:
    rows = [
        (extract_id, *row)
        for extract_id in (-1, 2, 3, 4, 5, 8, 99)
        for row in make_payment_version(100 + extract_id, 0.6)
    ]
    return rows + rows[::7] + [rows[0]] * 400


def _make_extract_run(extract_id: int, *timestamps: str) -> tuple:
    return (extract_id, *map(at, timestamps))


_EXTRACT_RUNS = [
    _make_extract_run(
        -1, "2007-03-01", "2007-04-01", "2007-03-20 10:00:00.5", "2007-04-09"
    ),
    _make_extract_run(2, "2007-03-01", "2007-04-01", "2007-04-02", "2007-04-03"),
    _make_extract_run(3, "2007-02-01", "2007-05-01", "2007-04-05", "2007-04-03"),
    _make_extract_run(4, "2007-04-01", "2007-05-01", "2007-05-02", "2007-06-30"),
    _make_extract_run(5, "2007-03-01", "2007-04-01", "2007-05-03", "2007-05-04"),
    _make_extract_run(6, "2007-04-01", "2007-05-01", "2007-05-15", "2007-05-16"),
    _make_extract_run(7, "2007-06-01", "2007-01-01", "2007-05-10", "2007-05-17"),
    _make_extract_run(
        8, "2007-04-01", "2007-05-01", "2007-05-15 00:00:00.000001", "2007-05-18"
    ),
    _make_extract_run(9, "2007-06-01", "2007-01-01", "2007-05-20", "2007-05-01"),
]


def _make_actors(seed: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for index, text in enumerate(
        [*TEXTS, "PLAIN ", " plain", "ZOË", "", "y" * 45 + "   "]
    ):
        first_name = text if rng.random() < 0.8 else text.swapcase()
        last_name = ("", "Smith", " smith")[
            index % 3 if index < 2 or rng.random() < 0.8 else 1
        ]
        last_update = at(rng.choice(TIMES[3:6])) if rng.random() < 0.7 else None
        if rng.random() < 0.9:
            rows.append((index - 3, first_name, last_name, last_update))
    return rows


def _make_archive(deliveries: dict[int, list[str]]) -> list[tuple]:
    records = [
        (delivery_no, text)
        for delivery_no, texts in deliveries.items()
        for text in texts
    ]
    return [
        (index * 3 - 10, delivery_no, text)
        for index, (delivery_no, text) in enumerate(records)
    ]


def _make_records_with_field(field_index: int, values: list[str]) -> list[str]:
    fields = ["7", "1", "1", "1", "1.00", "2007-03-02"]
    return [
        ",".join([*fields[:field_index], value, *fields[field_index + 1 :]])
        for value in values
    ]


_PAYMENT_DELIVERIES = {
    -2: [
        "1,5,5,5,5.00,2007-03-05 05:05:05",
        "2,5,5,5,5.00,2007-03-05",
        "900,1,1,1,1,2007-03-11 02:30:00",
    ],
    1: [
        *(
            "",
            "   ",
            ",,,,,",
            "1,2,3",
            "1,2,3,4,5.00,2007-03-01,",
            '1,2,3,4,"5.00,2007-03-01',
        ),
        "payment_id,customer_id,staff_id,rental_id,amount,payment_date",
        *_make_records_with_field(
            0, ["7", "07", "+7", " 7 ", '"7"', ' "7"', '7"', "", '""']
        ),
        *_make_records_with_field(0, ["7.0", "７", "7\t", '"7\n"', "-", "1e3"]),
        *_make_records_with_field(
            0,
            [
                str(HIGHEST),
                str(HIGHEST + 1),
                str(LOWEST),
                str(LOWEST - 1),
                "0" * 50 + "8",
                "9" * 50,
            ],
        ),
        *_make_records_with_field(
            1, ["32767", "32768", "-32768", "-32769", "NULL", " "]
        ),
        *_make_records_with_field(
            4,
            [
                "999.994",
                "999.995",
                "-999.995",
                "1.005",
                "-1.005",
                "1.00" + "4" * 50,
                "5.",
                ".5",
                '"1,5"',
            ],
        ),
        *_make_records_with_field(4, ["1e2", "NaN", "$1", "9" * 50, "-0.001", "+3"]),
        *_make_records_with_field(
            5,
            [
                "2007",
                "2007-3-1",
                "2007-02-29",
                "2008-02-29",
                "0000-01-01",
                "2007-03-01 24:00:00",
            ],
        ),
        *_make_records_with_field(
            5,
            [
                "2007-03-01 10:00",
                "2007-03-01T10:00:00Z",
                "2007-03-01 10:00:60",
                "2007-03-01\r",
            ],
        ),
        *_make_records_with_field(
            5,
            [
                "2007-03-01 10:00:00.",
                "2007-03-01 10:00:00.1234567",
                " 2007-03-01T10:00:00.123456 ",
            ],
        ),
    ],
    2: ['" 1"," +6 ",006,6,6.005,"2007-03-06T06:06:06.6"', "3,6,6,6,-6,2007-04-01"],
    3: ["4,1,1,1,1.00,2007-03-01", "+4,1,1,1,1.00,2007-03-01"],
    4: ["5,1,1,1,1.00,2007-03-01\n6,1,1,1,1.00,2007-03-01"],
    5: ["3,7,7,7,7.00,2007-03-07", "901,7,7,7,7.00,2007-03-07"],
    10: ["8,1,1,1,1.00,2007-03-01", ""],
    11: ["9,NA,1.5e3,n/a,.5,", "10,,5.,null,2,nan"],
    12: ["not a record"],
}

_ACTOR_DELIVERIES = {
    1: ["1,First,Dump,"],
    2: [
        *(
            f' {n} ,"{text.replace(chr(34), chr(34) * 2)}",Last,{TIMES[n % len(TIMES)]}'
            for n, text in enumerate(TEXTS)
        ),
        *(
            "100, bare ," + "z" * 45 + "  ,",
            '"101","","","2007-03-01"',
            '102,"a\n""b""\n","\n,",',
        ),
    ],
    3: [
        *(
            "1,,Last,",
            "2,First,,",
            ",First,Last,",
            '3,First,Last,""',
            "4,First,Last, ",
            '5,Fi"rst,Last,',
            '6,"a"b,c,',
        ),
        *(
            "7," + "x" * 46 + ",Last,",
            "8," + "x" * 45 + "\t,Last,",
            '9,"Unclosed,Last,',
        ),
        *("10,a,b,", "010,c,d,", "10,a,b,"),
        "actor_id,first_name,last_name,last_update",
    ],
    4: ["1,Same,Key,", "+1,Same,Key,"],
    5: ['1,Stray"quote,Last,', "2,Good,Record,"],
    6: ["1,Good,Record,", "2,Ends,Badly,2007-03-01\r"],
}

DATE_TEXTS = [
    *(
        "2020-01-02",
        "2020/01/02",
        "01/02/2020",
        "1/2/2020",
        "13/02/2020",
        "2/13/2020",
        "3/3/2020",
        " 2022-07-01 ",
    ),
    *(
        "29/2/2020",
        "29/2/2021",
        "2020-02-30",
        "2020-1-2",
        "31/12/2022",
        "0000-01-01",
        "0001-01-01",
        "12/31/9999",
    ),
    *(
        "2020-01-02\n",
        "\t2020-01-02",
        "2020-01-02 10:00",
        "２０２０-01-02",
        "1/2/20",
        "soon",
        "",
        "NA",
        " NA",
        " ",
        None,
    ),
]


def _make_bookings() -> list[tuple]:
    rng = random.Random(5)
    column_choices = (
        [1, 1, 1, 2, 3, 4, 5, 6, 404, HIGHEST, None],
        DATE_TEXTS,
        ["double", "Double ", "suite", 'twin, "sea view"\nquiet', " ", "", "NA", None],
        [1, 1, 2, 3, 4, 404, None],
        [100.0, 19.99, 0.0, -0.0, -35.5, 1e-7, 1.5e7, NAN, INFINITY, -INFINITY, None],
        ["EUR", "EUR", "GBP", "GBP", "USD", "eur", "EUR ", "", "NA", None],
    )
    rows = [
        tuple(rng.choice(choices) for choices in column_choices) for _ in range(500)
    ]
    return rows + rows[:20] + [(1, "5/6/2021", "double", 1, 80.0, "EUR")] * 260


_CLIENTS = [
    *(
        (1, 30, "007", "agency"),
        (2, None, "NA", ""),
        (2, None, "", None),
        (3, 40, "Ann", "x"),
        (3, 40, "ann", "x"),
    ),
    *(
        (4, -1, ' "Bo",\r\nJr. ', "Leisure"),
        (5, 22, "NULL", "NA"),
        (6, 23, "cr\rinside", " "),
        (7, 1, "unused", "x"),
    ),
    *(
        (7, 1, "unused", "x"),
        (HIGHEST, 2**53 + 1, "名前", "leisure"),
        (None, 1, "No id", "x"),
        (None, None, None, None),
    ),
]
_HOTELS = [
    *(
        (1, "1", "Line one\nLine two"),
        (2, "2.50", "here"),
        (2, "2.50", "there"),
        (3, "NA", None),
        (3, "3", ""),
    ),
    *((4, "", '"'), (None, "4", "NA")),
]

EDGE_CASE_ROWS = {
    "payment": make_payment_version(1, 0.85)
    + [payment(1000 + offset, time="2007-03-05") for offset in range(80)],
    "stage_payment": [row for row in make_payment_version(2, 0.7) if row[0] < 1000],
    "stage_payment_tmp": make_payment_version(3, 0.5),
    "extract_run": _EXTRACT_RUNS,
    "payment_extract": _make_extract_rows(),
    "actor": _make_actors(1),
    "stage_actor": _make_actors(2)[:-1],
    "payment_csv": _make_archive(_PAYMENT_DELIVERIES),
    "actor_csv": _make_archive(_ACTOR_DELIVERIES),
    "booking": _make_bookings(),
    "booking_client": _CLIENTS,
    "hotel": _HOTELS,
    "documents": [
        (
            doc_id,
            text,
            TEXTS[-doc_id % len(TEXTS)],
            None if doc_id % 2 else "",
            None if doc_id % 3 else doc_id,
        )
        for doc_id, text in enumerate(
            [
                *TEXTS,
                None,
                "\x00",
                "doc_id,text,lang,source,n_chars",
                'a "long"\n' * 30_000,
            ]
        )
    ],
}


def write(folder: Path, **overrides: list[tuple]) -> str:
    """Write all tables to a folder as Parquet, using the rows in ``overrides`` for any tables named there."""
    for name, rows in (EDGE_CASE_ROWS | overrides).items():
        write_parquet(folder / f"{name}.parquet", rows, SPECS[name])
    return str(folder)
