"""DuckDB SQL reference queries for the expected results of ``loads``."""

from layerload.queries.sql_parts import (
    AFTER_MARCH_LOAD,
    MARCH_PAYMENTS,
    PAYMENT_SELECT_LIST,
    SEQUENTIAL_LOAD_CTES,
    changed_columns_sql,
)

PROVISIONED_COLUMNS = """
WITH declared(kind, column_name, column_no, declared_type, required, is_key) AS (VALUES
    ('actor', 'actor_id', 1, 'bigint', true, true),
    ('actor', 'first_name', 2, 'varchar(45)', true, false),
    ('actor', 'last_name', 3, 'varchar(45)', true, false),
    ('actor', 'last_update', 4, 'timestamp_ntz', false, false),
    ('payment', 'payment_id', 1, 'bigint', true, true),
    ('payment', 'customer_id', 2, 'smallint', true, false),
    ('payment', 'staff_id', 3, 'smallint', true, false),
    ('payment', 'rental_id', 4, 'bigint', true, false),
    ('payment', 'amount', 5, 'decimal(5,2)', true, false),
    ('payment', 'payment_date', 6, 'timestamp_ntz', true, false)),
stored(layer, table_name, kind, row_count) AS (
    SELECT 'stage', 'actor', 'actor', count(*) FROM stage_actor
    UNION ALL SELECT 'stage', 'payment', 'payment', count(*) FROM stage_payment
    UNION ALL VALUES ('stage', 'payment_tmp', 'payment', 0), ('landing', 'actor', 'actor', 0),
                     ('landing', 'payment', 'payment', 0))
SELECT layer, table_name, column_name, column_no, declared_type, required, is_key, row_count
FROM stored JOIN declared USING (kind)"""

REFRESHED_DIMENSION = "SELECT * FROM actor"

_ACTOR_LOAD = """
refused AS (SELECT * FROM actor WHERE greatest(length(rtrim(first_name, ' ')), length(rtrim(last_name, ' '))) > 45),
landed_actors AS (
    SELECT actor_id, first_name[1:45] AS first_name, last_name[1:45] AS last_name, last_update FROM actor)"""


def _unless_rejected_sql(before_table: str, after_table: str) -> str:
    return f"""(SELECT * FROM {after_table} WHERE NOT EXISTS (FROM refused)
                UNION ALL SELECT * FROM {before_table} WHERE EXISTS (FROM refused))"""


DIMENSION_AFTER_LOAD = f"WITH {_ACTOR_LOAD} SELECT * FROM {_unless_rejected_sql('stage_actor', 'landed_actors')}"

FACT_AFTER_LOAD = f"WITH {AFTER_MARCH_LOAD} SELECT * FROM fact"

FACT_CHANGE_LOG = f"""
WITH {AFTER_MARCH_LOAD}
SELECT *, 'insert' AS action, []::VARCHAR[] AS changed_columns FROM fact ANTI JOIN stage_payment USING (payment_id)
UNION ALL
SELECT f.*, 'update', {changed_columns_sql("f", "s")}
FROM fact f JOIN stage_payment s ON s.payment_id = f.payment_id WHERE f <> s"""

BATCH_AND_FACT_AFTER_LOAD = f"""
WITH {AFTER_MARCH_LOAD}
SELECT 'payment_tmp' AS table_name, * FROM batch UNION ALL SELECT 'payment', * FROM fact"""


def _change_counts_sql(
    table_name: str, key: str, before_table: str, after_table: str
) -> str:
    return f"""
SELECT '{table_name}' AS table_name, count(a.{key}) AS row_count, count(*) FILTER (b.{key} IS NULL) AS inserted,
       count(*) FILTER (a.{key} = b.{key} AND a IS DISTINCT FROM b) AS updated,
       count(*) FILTER (a.{key} IS NULL) AS deleted
FROM {before_table} b FULL JOIN {_unless_rejected_sql(before_table, after_table)} a ON a.{key} = b.{key}"""


LOAD_CHANGE_COUNTS = f"WITH {_ACTOR_LOAD}, {AFTER_MARCH_LOAD}" + " UNION ALL ".join(
    [
        _change_counts_sql(
            "landing.actor", "actor_id", "(FROM actor LIMIT 0)", "landed_actors"
        ),
        _change_counts_sql(
            "landing.payment", "payment_id", "(FROM payment LIMIT 0)", "landing"
        ),
        _change_counts_sql("stage.actor", "actor_id", "stage_actor", "landed_actors"),
        _change_counts_sql(
            "stage.payment_tmp", "payment_id", "stage_payment_tmp", "batch"
        ),
        _change_counts_sql("stage.payment", "payment_id", "stage_payment", "fact"),
    ]
)

TABLES_AFTER_EMPTY_LOAD = f"""
SELECT 'landing.payment' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after,
       0::DECIMAL(20,2) AS amount_after
FROM {MARCH_PAYMENTS}
UNION ALL SELECT 'stage.payment_tmp', count(*), 0, 0 FROM stage_payment_tmp
UNION ALL SELECT 'stage.payment', count(*), count(*), coalesce(sum(amount), 0)::DECIMAL(20,2) FROM stage_payment"""

RELOAD_CHANGE_COUNTS = f"""
WITH RECURSIVE last_step AS (SELECT 12 AS n),
loads AS (SELECT unnest(range(1, 13)) AS step, * FROM {MARCH_PAYMENTS}),
{SEQUENTIAL_LOAD_CTES},
work AS (
    SELECT r.step::INT AS round_no,
           count(*) FILTER (b.in_batch IS NULL AND a.in_batch IS NOT NULL) AS batch_inserted,
           count(*) FILTER (b.in_batch <> a.in_batch) AS batch_updated,
           count(*) FILTER (b.in_batch IS NOT NULL AND a.in_batch IS NULL) AS batch_deleted,
           count(*) FILTER (b.in_fact IS NULL AND a.in_fact IS NOT NULL) AS fact_inserted,
           count(*) FILTER (b.in_fact <> a.in_fact) AS fact_updated
    FROM range(1, 13) r(step)
    LEFT JOIN states a ON a.step = r.step
    LEFT JOIN states b ON b.step = a.step - 1 AND b.payment_id = a.payment_id
    GROUP BY r.step)
SELECT * FROM work
WHERE round_no <= (SELECT min(round_no) FROM work
                   WHERE batch_inserted + batch_updated + batch_deleted + fact_inserted + fact_updated = 0)"""

FACT_AFTER_BACKFILL = f"""
WITH RECURSIVE last_step AS (SELECT 4 AS n),
loads AS (
    SELECT step, {PAYMENT_SELECT_LIST} FROM range(1, 5) m(step)
    JOIN payment ON payment_date BETWEEN make_timestamp(2007, step + 1, 1, 0, 0, 0)
                                     AND make_timestamp(2007, step + 2, 1, 0, 0, 0)),
{SEQUENTIAL_LOAD_CTES}
SELECT * FROM final_fact"""

FACT_AFTER_REPLAY = f"""
WITH RECURSIVE last_step AS (SELECT count(*) AS n FROM extract_run),
turns AS (SELECT extract_id, row_number() OVER (ORDER BY loaded_at, extract_id) AS step FROM extract_run),
loads AS (SELECT DISTINCT step, {PAYMENT_SELECT_LIST} FROM payment_extract JOIN turns USING (extract_id)),
{SEQUENTIAL_LOAD_CTES}
SELECT * FROM final_fact"""
