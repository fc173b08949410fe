"""Reference DuckDB SQL for the expected results of the queries in ``streams``."""

from layerload.queries.sql_parts import (
    VALIDATED_ACTORS,
    VALIDATED_PAYMENTS,
    PAYMENT_SELECT_LIST,
)

_LATEST_ROWS = f"""(
    SELECT {PAYMENT_SELECT_LIST}, extract_id FROM payment_extract
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY extract_id DESC) = 1)"""

FACT_WITH_LATEST_ROWS = f"""
SELECT * FROM {_LATEST_ROWS}
UNION ALL SELECT *, NULL FROM stage_payment ANTI JOIN payment_extract USING (payment_id)"""

LATEST_DELIVERED_PAYMENTS = f"""
WITH {VALIDATED_PAYMENTS}
SELECT {PAYMENT_SELECT_LIST}, delivery_no FROM validated WHERE valid
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY delivery_no DESC, record_id) = 1"""

DISTINCT_VERSIONS = f"SELECT DISTINCT {PAYMENT_SELECT_LIST} FROM payment_extract"

DAILY_TOTALS = f"""
SELECT payment_date::DATE AS payment_day, count(*) AS payments, sum(amount)::DECIMAL(20,2) AS amount_total
FROM {_LATEST_ROWS} GROUP BY 1"""

EXTRACT_RECEIPTS = """
SELECT extract_id, bool_or(loaded_at IS NOT NULL) AS logged, coalesce(sum(copies), 0)::BIGINT AS rows_received,
       count(payment_id) AS payments, coalesce(sum(amount), 0)::DECIMAL(20,2) AS amount_total,
       min(payment_date) AS first_payment, max(payment_date) AS last_payment
FROM (SELECT *, count(*) AS copies FROM payment_extract GROUP BY ALL) FULL JOIN extract_run USING (extract_id)
GROUP BY extract_id"""

LATEST_VALID_DUMP = f"""
WITH {VALIDATED_ACTORS}
SELECT * FROM newest_sound UNION ALL SELECT * FROM stage_actor WHERE NOT EXISTS (FROM newest_sound)"""
