"""Shared fragments for the ``*_sql`` modules, which define each query's expected result in DuckDB SQL.

The SQL is a reference implementation for the tests. It favours clarity over speed, using sequential merges and
pairwise comparisons, and shares no logic with the Spark code. Each source table must be registered as a view of
the same name.
"""

PAYMENT_VALUE_COLUMNS = (
    "customer_id",
    "staff_id",
    "rental_id",
    "amount",
    "payment_date",
)
VALUE_SELECT_LIST = ", ".join(PAYMENT_VALUE_COLUMNS)
PAYMENT_SELECT_LIST = f"payment_id, {VALUE_SELECT_LIST}"
VALUES_STRUCT = f"struct_pack({VALUE_SELECT_LIST})"

IN_MARCH = "payment_date BETWEEN TIMESTAMP '2007-03-01' AND TIMESTAMP '2007-04-01'"
IN_MAY = "payment_date BETWEEN TIMESTAMP '2007-05-01' AND TIMESTAMP '2007-06-01'"
MARCH_PAYMENTS = f"(SELECT * FROM payment WHERE {IN_MARCH})"


def changed_columns_sql(left: str, right: str, columns=PAYMENT_VALUE_COLUMNS) -> str:
    """Build a SQL expression that lists the columns whose values differ between two rows."""
    cases = ", ".join(
        f"CASE WHEN {left}.{c} IS DISTINCT FROM {right}.{c} THEN '{c}' END"
        for c in columns
    )
    return f"list_filter([{cases}], lambda name: name IS NOT NULL)"


def first_changed_column_sql(
    left: str, right: str, columns=PAYMENT_VALUE_COLUMNS
) -> str:
    return (
        "CASE "
        + " ".join(
            f"WHEN {left}.{c} IS DISTINCT FROM {right}.{c} THEN '{c}'" for c in columns
        )
        + " END"
    )


def single_column_update_exprs(
    target: str, source: str, columns=PAYMENT_VALUE_COLUMNS
) -> dict[str, str]:
    """Build per-column SQL expressions that update only the first changed column to its source value."""
    first_changed = first_changed_column_sql(target, source, columns)
    return {
        c: f"CASE WHEN {first_changed} = '{c}' THEN {source}.{c} ELSE {target}.{c} END"
        for c in columns
    }


def select_list_sql(expressions: dict[str, str]) -> str:
    return ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )


def sync_sql(target: str, source: str) -> str:
    return f"""(
    SELECT t.payment_id, {select_list_sql(single_column_update_exprs("t", "s"))}
    FROM {target} t JOIN {source} s ON t.payment_id = s.payment_id
    UNION ALL
    SELECT {PAYMENT_SELECT_LIST} FROM {source} WHERE payment_id NOT IN (SELECT payment_id FROM {target}))"""


def upsert_sql(target: str, source: str) -> str:
    return f"""(
    SELECT * FROM {sync_sql(target, source)}
    UNION ALL
    SELECT {PAYMENT_SELECT_LIST} FROM {target} WHERE payment_id NOT IN (SELECT payment_id FROM {source}))"""


AFTER_MARCH_LOAD = f"""
landing AS {MARCH_PAYMENTS},
batch AS {sync_sql("stage_payment_tmp", "landing")},
fact AS {upsert_sql("stage_payment", "batch")}"""


def _merge_struct_sql(target: str, source: str) -> str:
    fields = ", ".join(
        f"{name} := {value}"
        for name, value in single_column_update_exprs(target, source).items()
    )
    return f"CASE WHEN {target} IS NULL THEN {source} ELSE struct_pack({fields}) END"


# Computes each key's batch and fact row after every load step.
# Requires ``loads`` (step and the payment columns) and ``last_step`` (n).
SEQUENTIAL_LOAD_CTES = f"""
all_keys AS (
    SELECT payment_id FROM loads UNION SELECT payment_id FROM stage_payment_tmp
    UNION SELECT payment_id FROM stage_payment),
states(step, payment_id, in_batch, in_fact) AS (
    SELECT 0, k.payment_id, b.packed, f.packed
    FROM all_keys k
    LEFT JOIN (SELECT payment_id, {VALUES_STRUCT} AS packed FROM stage_payment_tmp) b USING (payment_id)
    LEFT JOIN (SELECT payment_id, {VALUES_STRUCT} AS packed FROM stage_payment) f USING (payment_id)
    UNION ALL
    SELECT step, payment_id, synced,
           CASE WHEN synced IS NULL THEN in_fact ELSE {_merge_struct_sql("in_fact", "synced")} END
    FROM (
        SELECT s.step + 1 AS step, s.payment_id, in_fact,
               CASE WHEN landed IS NOT NULL THEN {_merge_struct_sql("in_batch", "landed")} END AS synced
        FROM states s
        LEFT JOIN (SELECT step, payment_id, {VALUES_STRUCT} AS landed FROM loads) l
            ON l.step = s.step + 1 AND l.payment_id = s.payment_id
        WHERE s.step < (SELECT n FROM last_step))),
final_fact AS (SELECT payment_id, unnest(in_fact) FROM states
               WHERE step = (SELECT n FROM last_step) AND in_fact IS NOT NULL)"""

_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^,"\r\n]*)'
_INTEGER_PATTERN = "[+-]?[0-9]+"
_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?"


def _split_fields_sql(archive_table: str, columns) -> str:
    pattern = "^" + ",".join([_FIELD_PATTERN] * len(columns)) + "$"
    raw_fields = ", ".join(
        f"regexp_extract(csv_text, '{pattern}', {i}) AS raw{i}"
        for i in range(1, len(columns) + 1)
    )
    values = ", ".join(
        f"""CASE WHEN starts_with(raw{i}, '"') THEN replace(raw{i}[2:-2], '""', '"')
            ELSE nullif(raw{i}, '') END AS {name}_text"""
        for i, name in enumerate(columns, start=1)
    )
    return f"""SELECT record_id, delivery_no, csv_text, regexp_matches(csv_text, '{pattern}') AS well_formed, {values}
    FROM (SELECT *, {raw_fields} FROM {archive_table})"""


def _value_and_error_sql(name: str, declared_type: str, required: bool) -> str:
    text = f"{name}_text"
    trimmed = f"trim({name}_text, ' ')"
    if declared_type == "name":
        value = f"CASE WHEN length(rtrim({text}, ' ')) <= 45 THEN {text}[1:45] END"
        cast_error = "'too_long'"
    elif declared_type == "TIMESTAMP":
        is_timestamp = f"regexp_full_match({trimmed}, '{_TIMESTAMP_PATTERN}') AND NOT starts_with({trimmed}, '0000')"
        value = f"CASE WHEN {is_timestamp} THEN try_cast({trimmed} AS TIMESTAMP) END"
        cast_error = "'bad_syntax'"
    else:
        pattern = _INTEGER_PATTERN + (
            r"(\.[0-9]+)?" if declared_type.startswith("DECIMAL") else ""
        )
        is_numeric = f"regexp_full_match({trimmed}, '{pattern}')"
        truncated = rf"regexp_replace({trimmed}, '^([+-]?)0*([0-9]+(\.[0-9]{{1,3}})?)[0-9]*$', '\1\2')"
        decimal_value = f"try_cast({truncated} AS DECIMAL(38,3))"
        value = f"CASE WHEN {is_numeric} THEN try_cast(round({decimal_value}, 2) AS {declared_type}) END"
        cast_error = f"CASE WHEN {is_numeric} THEN 'out_of_range' ELSE 'bad_syntax' END"
    null_error = "'missing'" if required else "NULL"
    error = f"CASE WHEN {text} IS NULL THEN {null_error} WHEN {value} IS NULL THEN {cast_error} END"
    return f"{value} AS {name}, {error} AS {name}_fault"


def _validation_ctes(archive_table: str, types: dict[str, str], optional=()) -> str:
    """Build the CTEs that validate archived CSV records.

    These are ``validated`` (parsed records), ``faults`` (validation errors), ``findings`` (a summary per delivery)
    and ``newest_sound`` (the rows of the latest valid delivery).
    """
    key = next(iter(types))
    checks = ", ".join(
        _value_and_error_sql(name, dtype, name not in optional)
        for name, dtype in types.items()
    )
    column_errors = " UNION ALL ".join(
        f"SELECT record_id, '{name}', delivery_no, {name}_fault FROM validated "
        f"WHERE well_formed AND {name}_fault IS NOT NULL"
        for name in types
    )
    return f"""
validated AS (
    SELECT *, well_formed AND coalesce({", ".join(f"{name}_fault" for name in types)}) IS NULL AS valid
    FROM (SELECT *, {checks} FROM ({_split_fields_sql(archive_table, list(types))}))),
faults AS (
    SELECT record_id, '*' AS column_name, delivery_no, 'malformed' AS fault FROM validated WHERE NOT well_formed
    UNION ALL {column_errors}),
findings AS (
    SELECT delivery_no, count(*) AS records, bool_and(valid) AND count(DISTINCT {key}) = count(*) AS sound
    FROM validated GROUP BY delivery_no),
newest_sound AS (
    SELECT {", ".join(types)} FROM validated WHERE delivery_no = (SELECT max(delivery_no) FROM findings WHERE sound))"""


ACTOR_TYPES = {
    "actor_id": "BIGINT",
    "first_name": "name",
    "last_name": "name",
    "last_update": "TIMESTAMP",
}
PAYMENT_TYPES = {
    "payment_id": "BIGINT",
    "customer_id": "SMALLINT",
    "staff_id": "SMALLINT",
    "rental_id": "BIGINT",
    "amount": "DECIMAL(5,2)",
    "payment_date": "TIMESTAMP",
}
VALIDATED_ACTORS = _validation_ctes("actor_csv", ACTOR_TYPES, optional=("last_update",))
VALIDATED_PAYMENTS = _validation_ctes("payment_csv", PAYMENT_TYPES)

_DATE_PATTERNS = {
    "yyyy-MM-dd": ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
    "yyyy/MM/dd": ("[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d"),
    "M/d/yyyy": ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y"),
    "d/M/yyyy": ("[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"),
}
DAY_BY_FORMAT = {
    name: f"""CASE WHEN regexp_full_match(trim(booking_date, ' '), '{regex}') AND NOT contains(booking_date, '0000')
              THEN try_strptime(trim(booking_date, ' '), '{date_format}')::DATE END"""
    for name, (regex, date_format) in _DATE_PATTERNS.items()
}
BOOKING_DAY = f"coalesce({', '.join(DAY_BY_FORMAT.values())})"


def nullif_missing_sql(column: str) -> str:
    return f"nullif(nullif({column}, ''), 'NA')"


BOOKING_RECORDS = f"""
cleaned AS (
    SELECT client_id, {nullif_missing_sql("booking_date")} AS date_text, {BOOKING_DAY} AS day, {nullif_missing_sql("room_type")} AS room_type,
           hotel_id,
           CASE WHEN isnan(booking_cost) THEN NULL WHEN currency = 'EUR' THEN booking_cost * 0.8::DOUBLE
                ELSE booking_cost END AS booking_cost,
           CASE WHEN currency = 'EUR' THEN 'GBP' ELSE {nullif_missing_sql("currency")} END AS currency
    FROM booking),
clients AS (
    SELECT client_id, age, {nullif_missing_sql("name")} AS client_name, {nullif_missing_sql("type")} AS client_type FROM booking_client),
hotels AS (SELECT hotel_id, {nullif_missing_sql("name")} AS hotel_name FROM hotel),
records AS (
    SELECT b.client_id, day AS booking_date, room_type, b.hotel_id, booking_cost, currency, age, client_name,
           client_type, hotel_name
    FROM cleaned b
    JOIN clients c ON b.client_id IS NOT DISTINCT FROM c.client_id
    JOIN hotels h ON b.hotel_id IS NOT DISTINCT FROM h.hotel_id
    WHERE date_text IS NULL OR day IS NOT NULL)"""
