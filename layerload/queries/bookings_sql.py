"""DuckDB SQL reference queries for the expected results of ``bookings``."""

from layerload.queries.sql_parts import (
    BOOKING_DAY,
    BOOKING_RECORDS,
    DAY_BY_FORMAT,
    nullif_missing_sql,
)

PROCESSED_BOOKINGS = f"WITH {BOOKING_RECORDS} SELECT * FROM records"

BOOKING_TABLE = f"WITH {BOOKING_RECORDS} SELECT * REPLACE (booking_date::VARCHAR AS booking_date) FROM records"

DEDUPLICATED_BOOKINGS = f"""
WITH {BOOKING_RECORDS},
client_rows AS (SELECT *, count(*) OVER (PARTITION BY client_id) AS versions FROM (SELECT DISTINCT * FROM clients)),
hotel_rows AS (SELECT *, count(*) OVER (PARTITION BY hotel_id) AS versions FROM (SELECT DISTINCT * FROM hotels))
SELECT b.client_id, day AS booking_date, room_type, b.hotel_id, booking_cost, currency, age, client_name, client_type,
       hotel_name,
       CASE WHEN c.versions = 1 THEN 'matched' WHEN b.client_id IN (SELECT client_id FROM clients) THEN 'conflict'
            ELSE 'unknown' END AS client_match,
       CASE WHEN h.versions = 1 THEN 'matched' WHEN b.hotel_id IN (SELECT hotel_id FROM hotels) THEN 'conflict'
            ELSE 'unknown' END AS hotel_match
FROM cleaned b
LEFT JOIN client_rows c ON c.client_id = b.client_id AND c.versions = 1
LEFT JOIN hotel_rows h ON h.hotel_id = b.hotel_id AND h.versions = 1"""

_FINITE_COST_FILTER = "FILTER (isfinite(booking_cost))"

HOTEL_MONTH_REVENUE = f"""
WITH {BOOKING_RECORDS}
SELECT hotel_id, date_trunc('month', booking_date)::DATE AS booking_month, currency, count(*) AS records,
       count(DISTINCT client_id) AS distinct_clients, sum(booking_cost) {_FINITE_COST_FILTER} AS total_cost,
       avg(booking_cost) {_FINITE_COST_FILTER} AS average_cost
FROM records GROUP BY ALL"""

SEGMENT_TOTALS = f"""
WITH {BOOKING_RECORDS}
SELECT ['both', 'client_type', 'room_type', 'total'][grouping(client_type, room_type) + 1] AS level, client_type,
       room_type, count(*) AS records, sum(booking_cost) {_FINITE_COST_FILTER} AS total_gbp
FROM records WHERE currency = 'GBP' GROUP BY CUBE (client_type, room_type)"""

RECORD_NULL_COUNTS = f"WITH {BOOKING_RECORDS} " + " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) - count({column}) AS null_rows, count(*) AS total_rows,
               count(*) = count({column}) AS passed FROM records"""
    for column in ("client_id", "booking_date", "room_type", "hotel_id")
)

CURRENCY_AUDIT = f"""
SELECT code AS currency, CASE WHEN code = 'EUR' THEN 'GBP' ELSE code END AS currency_after,
       code IS NOT DISTINCT FROM 'EUR' AS converted, count(*) AS bookings, count(*) {_FINITE_COST_FILTER} AS costed_bookings,
       sum(booking_cost) {_FINITE_COST_FILTER} AS cost_before,
       cost_before * CASE WHEN code = 'EUR' THEN 0.8::DOUBLE ELSE 1 END AS cost_after
FROM (SELECT {nullif_missing_sql("currency")} AS code, booking_cost FROM booking) GROUP BY code"""

UNMATCHED_BOOKINGS = """
SELECT * FROM (
    SELECT *, NOT EXISTS (FROM booking_client c WHERE c.client_id IS NOT DISTINCT FROM b.client_id) AS client_missing,
           NOT EXISTS (FROM hotel h WHERE h.hotel_id IS NOT DISTINCT FROM b.hotel_id) AS hotel_missing
    FROM booking b)
WHERE client_missing OR hotel_missing"""

JOIN_FANOUT = " UNION ALL ".join(
    f"""
SELECT *, bookings * (listed_rows - 1) AS extra_rows FROM (
    SELECT *, (SELECT count(*) FROM booking WHERE {join_key} IS NOT DISTINCT FROM key_value) AS bookings FROM (
        SELECT '{dimension}' AS dimension, {join_key} AS key_value, count(*) AS listed_rows,
               count(DISTINCT listed) AS distinct_rows
        FROM {dimension} listed GROUP BY {join_key} HAVING count(*) > 1))"""
    for dimension, join_key in (("booking_client", "client_id"), ("hotel", "hotel_id"))
)


def _column_profile_sql(table_name: str, column: str) -> str:
    is_numeric = column in ("client_id", "hotel_id", "age", "booking_cost")
    value_expr = (
        f"CASE WHEN NOT isnan({column}) THEN {column} END"
        if is_numeric
        else nullif_missing_sql(column)
    )
    return f"""
SELECT '{table_name}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
       count(*) - count({value_expr}) AS null_rows, count(DISTINCT {value_expr}) AS distinct_values,
       {"NULL" if is_numeric else f"max(length({value_expr}))"}::INT AS max_length
FROM {table_name}"""


_INPUT_COLUMNS = {
    "booking": (
        "client_id",
        "booking_date",
        "room_type",
        "hotel_id",
        "booking_cost",
        "currency",
    ),
    "booking_client": ("client_id", "age", "name", "type"),
    "hotel": ("hotel_id", "name", "address"),
}
INPUT_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, column)
    for table, columns in _INPUT_COLUMNS.items()
    for column in columns
)

_MONTH_FIRST = DAY_BY_FORMAT["M/d/yyyy"]
_DAY_FIRST = DAY_BY_FORMAT["d/M/yyyy"]

NORMALIZED_DATES = f"""
SELECT booking_date AS date_text, {BOOKING_DAY} AS parsed_date,
       CASE {" ".join(f"WHEN {date_expr} IS NOT NULL THEN '{fmt}'" for fmt, date_expr in DAY_BY_FORMAT.items())} END
           AS date_format,
       coalesce({_MONTH_FIRST} <> {_DAY_FIRST}, false) AS ambiguous, count(*) AS bookings
FROM booking WHERE {nullif_missing_sql("booking_date")} IS NOT NULL GROUP BY booking_date"""

DATES_BY_INFERRED_FORMAT = f"""
WITH readings AS (SELECT *, {_MONTH_FIRST} AS as_month_first, {_DAY_FIRST} AS as_day_first FROM booking),
habits AS (
    SELECT hotel_id, count(as_day_first) FILTER (as_month_first IS NULL)
                     > count(as_month_first) FILTER (as_day_first IS NULL) AS habit
    FROM readings GROUP BY hotel_id)
SELECT client_id, hotel_id, booking_date AS date_text, coalesce(habit, false) AS day_first,
       CASE WHEN habit THEN as_day_first ELSE as_month_first END AS resolved_date
FROM readings LEFT JOIN habits USING (hotel_id) WHERE as_month_first <> as_day_first"""
