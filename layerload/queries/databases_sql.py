"""DuckDB SQL reference queries for the expected results of ``databases``."""

from layerload.queries.bookings_sql import BOOKING_TABLE
from layerload.queries.sql_parts import IN_MARCH, IN_MAY, PAYMENT_SELECT_LIST

ALL_PAYMENTS = "SELECT * FROM payment"

RENAMED_MAY_PAYMENTS = f"""
SELECT payment_id AS payment_no, customer_id AS payer_id, amount AS paid, payment_date AS paid_at
FROM payment WHERE {IN_MAY}"""

ALL_FACT_ROWS = "SELECT * FROM stage_payment"


def _csv_field_sql(column: str) -> str:
    needs_quotes = f"""{column} = '' OR regexp_matches({column}, '[,"\\r\\n]')"""
    return f"""CASE WHEN {needs_quotes} THEN '"' || replace({column}, '"', '""') || '"' ELSE {column} END"""


DUMPED_RECORDS = f"""
SELECT 'payment' AS table_name, concat_ws(',', {PAYMENT_SELECT_LIST}) AS csv_text FROM payment WHERE {IN_MARCH}
UNION ALL
SELECT 'booking_client', concat(client_id, ',', age, ',', {_csv_field_sql("name")}, ',', {_csv_field_sql("type")})
FROM booking_client"""

BOOKINGS_IN_BOTH_DATABASES = f"""
WITH stored AS ({BOOKING_TABLE})
SELECT 'source' AS stored_in, * FROM stored UNION ALL SELECT 'warehouse', * FROM stored WHERE client_id > 5"""
