"""DuckDB SQL reference queries for the expected results of ``exports``."""

from layerload.queries.sql_parts import (
    BOOKING_RECORDS,
    IN_MAY,
    MARCH_PAYMENTS,
    PAYMENT_SELECT_LIST,
)


def _csv_field_sql(column: str) -> str:
    return rf"""CASE WHEN {column} = '' OR regexp_matches({column}, '[,"\r\n]')
                THEN '"' || replace({column}, '"', '""') || '"' ELSE {column} END"""


ACTOR_CSV_RECORDS = f"""
SELECT actor_id,
       concat_ws(',', actor_id, {_csv_field_sql("first_name")}, {_csv_field_sql("last_name")}, coalesce(last_update::VARCHAR, ''))
           AS csv_text
FROM actor"""

PAYMENT_CSV_RECORDS = f"SELECT payment_id, concat_ws(',', {PAYMENT_SELECT_LIST}) AS csv_text FROM {MARCH_PAYMENTS}"

MONTHLY_EXTRACT_TOTALS = """
SELECT opens::DATE AS window_start, count(*) AS records,
       count(*) FILTER (payment_date = opens + INTERVAL 1 MONTH) AS shared_records,
       sum(amount)::DECIMAL(20,2) AS amount_total
FROM (SELECT DISTINCT date_trunc('month', payment_date) AS opens FROM payment)
JOIN payment ON payment_date BETWEEN opens AND opens + INTERVAL 1 MONTH
GROUP BY opens"""

BOOKING_EXPORT_COUNTS = f"""
WITH {BOOKING_RECORDS}
SELECT count(*) AS source_rows, count(*) FILTER (client_id > 5) AS exported_rows FROM records"""

PAYMENTS_WITH_INFERRED_TYPES = f"""
SELECT payment_id, customer_id::BIGINT AS customer_id, staff_id::BIGINT AS staff_id, rental_id,
       amount::VARCHAR::DOUBLE AS amount, strftime(payment_date, '%Y-%m-%d %H:%M:%S.%f') AS payment_date
FROM (SELECT * FROM payment WHERE {IN_MAY})"""

ALL_DOCUMENTS = "SELECT * FROM documents"

FIRST_PAYMENTS = (
    "SELECT payment_id, customer_id FROM payment ORDER BY payment_id LIMIT 5"
)

BATCH_ROWS_PER_CASHIER = """
SELECT staff_id, count(*) AS batch_rows,
       count(*) FILTER (payment_id NOT IN (SELECT payment_id FROM stage_payment)) AS rows_not_in_fact
FROM stage_payment_tmp GROUP BY staff_id"""
