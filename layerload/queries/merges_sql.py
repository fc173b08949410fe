"""Reference DuckDB SQL for the expected results of the queries in ``merges``."""

from layerload.queries.sql_parts import (
    IN_MARCH,
    MARCH_PAYMENTS,
    select_list_sql,
    changed_columns_sql,
    first_changed_column_sql,
    single_column_update_exprs,
    sync_sql,
    upsert_sql,
)

_ACTOR_VALUE_COLUMNS = ("first_name", "last_name", "last_update")

SYNCED_BATCH = f"SELECT * FROM {sync_sql('stage_payment_tmp', MARCH_PAYMENTS)}"

PLANNED_SYNC = f"""
SELECT payment_id, action, CASE WHEN action = 'update' THEN changed[1] END AS updated_column,
       (CASE WHEN action = 'update' THEN len(changed) - 1 ELSE 0 END)::INT AS columns_left
FROM (
    SELECT coalesce(s.payment_id, t.payment_id) AS payment_id, {changed_columns_sql("t", "s")} AS changed,
           CASE WHEN t.payment_id IS NULL THEN 'insert' WHEN s.payment_id IS NULL THEN 'delete'
                WHEN s = t THEN 'none' ELSE 'update' END AS action
    FROM stage_payment_tmp t FULL JOIN {MARCH_PAYMENTS} s ON t.payment_id = s.payment_id)"""

SYNCED_ACTORS = f"""
SELECT t.actor_id, {select_list_sql(single_column_update_exprs("t", "s", _ACTOR_VALUE_COLUMNS))},
       CASE WHEN {first_changed_column_sql("t", "s", _ACTOR_VALUE_COLUMNS)} IS NULL THEN 'none' ELSE 'update' END AS action
FROM stage_actor t JOIN actor s ON t.actor_id = s.actor_id
UNION ALL SELECT *, 'insert' FROM actor ANTI JOIN stage_actor USING (actor_id)"""

UPSERTED_FACT = f"SELECT * FROM {upsert_sql('stage_payment', 'stage_payment_tmp')}"

UPSERTED_FACT_BY_MONTH = f"SELECT *, date_trunc('month', payment_date)::DATE AS payment_month FROM ({UPSERTED_FACT})"

FACT_AFTER_FULL_ROW_UPSERT = f"""
SELECT * FROM {MARCH_PAYMENTS}
UNION ALL SELECT * FROM stage_payment ANTI JOIN {MARCH_PAYMENTS} USING (payment_id)"""

FACT_WITH_SYNCED_WINDOW = f"{FACT_AFTER_FULL_ROW_UPSERT} WHERE NOT {IN_MARCH}"

STABLE_FACT = f"""
SELECT s.*, (CASE WHEN t.payment_id IS NULL THEN 1 ELSE len({changed_columns_sql("t", "s")}) END)::INT AS runs_changed
FROM payment s LEFT JOIN stage_payment t ON t.payment_id = s.payment_id
UNION ALL SELECT *, 0 FROM stage_payment ANTI JOIN payment USING (payment_id)"""

UPDATED_FACT = f"""
SELECT t.payment_id, {select_list_sql(single_column_update_exprs("t", "s"))}, {first_changed_column_sql("t", "s")} AS updated_column
FROM stage_payment t JOIN payment s ON t.payment_id = s.payment_id
UNION ALL SELECT *, NULL FROM stage_payment ANTI JOIN payment USING (payment_id)"""

FACT_WITHOUT_DELETED = (
    "SELECT * FROM stage_payment SEMI JOIN payment USING (payment_id)"
)

FACT_WITH_NEW_KEYS = """
SELECT *, false AS inserted FROM stage_payment
UNION ALL SELECT *, true FROM payment ANTI JOIN stage_payment USING (payment_id)"""

FACT_WITH_HIGHER_KEYS = """
SELECT * FROM stage_payment
UNION ALL SELECT * FROM payment WHERE coalesce(payment_id > (SELECT max(payment_id) FROM stage_payment), true)"""
