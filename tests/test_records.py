"""Fuzz tests comparing record validation with a reference implementation on synthetically corrupted records."""

import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from layerload.model import ACTOR, PAYMENT, RAW_RECORDS
from layerload.operators.records import validate_records
from layerload.schema import ColumnSpec, TableSpec
from tests.helpers import create_dataframe, run_sql

CORRUPTION_FRAGMENTS = [
    *"0123456789" * 3,
    *' ,"+-.T:/\n\r\t\\eZ\x00\x85\xa0٣🎬',
    '""',
    "99",
    "000",
    " " * 30,
    "x" * 30,
    *[""] * 8,
]


def corrupt_text(text: str, rng: random.Random) -> str:
    for _ in range(rng.choice([1, 1, 2, 3])):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(CORRUPTION_FRAGMENTS)
            + text[position + rng.choice([0, 1, 1, 2]) :]
        )
    return text


def reference_split_fields(text: str) -> list[str | None] | None:
    raw_fields, in_quotes = [""], False
    for character in text:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            raw_fields.append("")
        else:
            raw_fields[-1] += character
    values = []
    for field in raw_fields:
        if (
            len(field) > 1
            and field[0] == field[-1] == '"'
            and '"' not in field[1:-1].replace('""', "")
        ):
            values.append(field[1:-1].replace('""', '"'))
        elif set(field) & set('"\r\n'):
            return None
        else:
            values.append(field or None)
    return values


def value_by_hand(text: str | None, column: ColumnSpec) -> tuple[object, str | None]:
    if text is None:
        return None, "missing" if column.required else None
    if column.is_text:
        return (None, "too_long") if text[45:].strip(" ") else (text[:45], None)
    text = text.strip(" ")
    if column.stored_type == "timestamp_ntz":
        timestamp_match = re.fullmatch(
            r"\d{4}-\d\d-\d\d([ T](?!24)\d\d:\d\d:\d\d(\.\d{1,6})?)?", text, re.ASCII
        )
        try:
            return datetime.fromisoformat(text if timestamp_match else ""), None
        except ValueError:
            return None, "bad_syntax"
    is_decimal = column.stored_type == "decimal(5,2)"
    if not re.fullmatch(
        r"[+-]?\d+(\.\d+)?" if is_decimal else r"[+-]?\d+", text, re.ASCII
    ):
        return None, "bad_syntax"
    value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=5000))
    limit = {"smallint": 2**15, "bigint": 2**63}.get(column.stored_type)
    in_range = -1000 < value < 1000 if is_decimal else -limit <= value < limit
    return (value, None) if in_range else (None, "out_of_range")


def reference_parse_record(text: str, spec: TableSpec) -> tuple:
    fields = reference_split_fields(text)
    if fields is None or len(fields) != len(spec.columns):
        return (*[None] * len(spec.columns), "*:malformed")
    values, errors = zip(*map(value_by_hand, fields, spec.columns))
    return (
        *values,
        ";".join(f"{name}:{error}" for name, error in zip(spec.names, errors) if error)
        or None,
    )


@pytest.mark.parametrize(
    ("archive", "spec"), [("payment_csv", PAYMENT), ("actor_csv", ACTOR)]
)
def test_values_and_errors_match_reference_implementation(
    spark, sample_dir, archive, spec
):
    rng, (_, original_rows) = random.Random(7), run_sql(
        f"SELECT csv_text FROM {archive} ORDER BY record_id", sample_dir
    )
    records = [
        (record_id, 1, corrupt_text(rng.choice(original_rows)[0], rng))
        for record_id in range(50_000)
    ]
    validated_df = validate_records(
        create_dataframe(spark, records, RAW_RECORDS), spec
    ).select("csv_text", *spec.names, "reason")
    results = validated_df.collect()
    assert 0 < sum(row.reason is None for row in results) < len(results) == len(records)
    for text, *actual in results:
        assert tuple(actual) == reference_parse_record(text, spec), repr(text)
