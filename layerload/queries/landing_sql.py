"""DuckDB SQL reference queries for the expected results of ``landing``."""

from layerload.queries.sql_parts import (
    ACTOR_TYPES,
    VALIDATED_ACTORS,
    VALIDATED_PAYMENTS,
    PAYMENT_SELECT_LIST,
    PAYMENT_TYPES,
    SEQUENTIAL_LOAD_CTES,
)

LANDED_ACTORS = f"WITH {VALIDATED_ACTORS} SELECT * FROM newest_sound"
LANDED_PAYMENTS = f"WITH {VALIDATED_PAYMENTS} SELECT * FROM newest_sound"

ACTOR_FIELD_ERRORS = f"WITH {VALIDATED_ACTORS} SELECT * FROM faults"
PAYMENT_FIELD_ERRORS = f"WITH {VALIDATED_PAYMENTS} SELECT * FROM faults"

LOAD_RECEIPTS = f"""
WITH {VALIDATED_PAYMENTS}
SELECT delivery_no, records, sound AS accepted, CASE WHEN sound THEN 0::BIGINT END AS rows_before,
       coalesce((SELECT arg_max(e.records, e.delivery_no) FROM findings e
                 WHERE e.sound AND e.delivery_no <= v.delivery_no), 0) AS rows_after
FROM findings v"""

APPEND_RECEIPTS = f"""
WITH RECURSIVE {VALIDATED_PAYMENTS},
turns AS (
    SELECT delivery_no, sound, row_number() OVER (ORDER BY delivery_no) AS step,
           (SELECT coalesce(list(DISTINCT other.delivery_no), [])
            FROM validated own JOIN validated other USING (payment_id)
            WHERE own.delivery_no = v.delivery_no AND other.delivery_no < v.delivery_no AND v.sound) AS shares_keys_with
    FROM findings v),
attempts(step, delivery_no, taken) AS (
    SELECT 0::BIGINT, NULL::INT, []::INT[]
    UNION ALL
    SELECT t.step, t.delivery_no,
           CASE WHEN t.sound AND NOT list_has_any(taken, shares_keys_with) THEN list_append(taken, t.delivery_no)
                ELSE taken END
    FROM attempts a JOIN turns t ON t.step = a.step + 1)
SELECT a.delivery_no, list_contains(taken, a.delivery_no) AS accepted, count(j.record_id) AS total_rows,
       coalesce(sum(amount), 0)::DECIMAL(20,2) AS amount_total
FROM attempts a LEFT JOIN validated j ON list_contains(taken, j.delivery_no)
WHERE step > 0 GROUP BY ALL"""

FACT_AFTER_DELIVERIES = f"""
WITH RECURSIVE {VALIDATED_PAYMENTS},
turns AS (SELECT delivery_no, row_number() OVER (ORDER BY delivery_no) AS step FROM findings WHERE sound),
last_step AS (SELECT count(*) AS n FROM turns),
loads AS (SELECT step, {PAYMENT_SELECT_LIST} FROM validated JOIN turns USING (delivery_no)),
{SEQUENTIAL_LOAD_CTES}
SELECT * FROM final_fact"""


def _record_status_sql(validation_ctes: str, columns: list[str]) -> str:
    return f"""
WITH {validation_ctes}
SELECT record_id, delivery_no,
       CASE WHEN NOT valid THEN 'invalid'
            WHEN record_id = min(record_id) OVER (PARTITION BY delivery_no, valid, validated.{columns[0]}) THEN 'loaded'
            ELSE 'repeated_key' END AS status,
       {", ".join(f"CASE WHEN valid THEN {column} END AS {column}" for column in columns)}
FROM validated"""


ACTOR_RECORDS_WITH_STATUS = _record_status_sql(VALIDATED_ACTORS, list(ACTOR_TYPES))
PAYMENT_RECORDS_WITH_STATUS = _record_status_sql(
    VALIDATED_PAYMENTS, list(PAYMENT_TYPES)
)

DUPLICATE_PAYMENT_KEYS = f"""
WITH {VALIDATED_PAYMENTS}
SELECT delivery_no, payment_id, count(*) AS records, count(DISTINCT csv_text) AS distinct_texts,
       min(record_id) AS first_record_id
FROM validated WHERE well_formed AND payment_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

_FIELD_TEXTS = " UNION ALL ".join(
    f"SELECT delivery_no, '{column}' AS column_name, trim(coalesce({column}_text, ''), ' ') AS text FROM validated "
    "WHERE well_formed"
    for column in PAYMENT_TYPES
)

INFERRED_TYPES = rf"""
WITH {VALIDATED_PAYMENTS},
texts AS (
    SELECT *, text IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan') AS missing FROM ({_FIELD_TEXTS}))
SELECT delivery_no, column_name,
       CASE WHEN bool_and(missing) THEN 'double'
            WHEN bool_and(missing OR regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL)
                THEN 'bigint'
            WHEN bool_and(missing OR regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
                THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (NOT missing) AS present_values, count(*) FILTER (missing) AS missing_values
FROM texts GROUP BY delivery_no, column_name"""
