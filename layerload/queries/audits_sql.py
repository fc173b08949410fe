"""DuckDB SQL equivalents of the queries in ``audits``."""

from layerload.queries.sql_parts import (
    AFTER_MARCH_LOAD,
    VALUES_STRUCT,
    PAYMENT_SELECT_LIST,
    VALUE_SELECT_LIST,
    changed_columns_sql,
)

DUPLICATE_ACTOR_NAMES = """
SELECT actor_id, min(actor_id) OVER same_name AS first_actor_id, count(*) OVER same_name AS group_size
FROM actor WHERE trim(first_name || last_name, ' ') <> ''
WINDOW same_name AS (PARTITION BY lower(trim(first_name, ' ')), lower(trim(last_name, ' ')))
QUALIFY group_size > 1"""

DUPLICATE_PAYMENTS = f"""
SELECT payment_id, min(payment_id) OVER copies AS original_id, count(*) OVER copies AS group_size, amount
FROM payment WINDOW copies AS (PARTITION BY {VALUE_SELECT_LIST}) QUALIFY payment_id <> original_id"""

SOURCE_AND_STAGE_DIFFERENCES = f"""
SELECT coalesce(s.payment_id, t.payment_id) AS payment_id,
       CASE WHEN t.payment_id IS NULL THEN 'missing_in_stage' WHEN s.payment_id IS NULL THEN 'deleted_at_source'
            ELSE 'changed' END AS status,
       CASE WHEN s.payment_id = t.payment_id THEN {changed_columns_sql("t", "s")} ELSE [] END AS changed_columns,
       (coalesce(s.amount, 0) - coalesce(t.amount, 0))::DECIMAL(6,2) AS amount_gap
FROM payment s FULL JOIN stage_payment t ON t.payment_id = s.payment_id
WHERE len({changed_columns_sql("t", "s")}) > 0"""

DAILY_CONTROL_TOTALS = """
WITH s AS (SELECT payment_date::DATE AS payment_day, count(*) AS n, sum(amount) AS total FROM payment GROUP BY 1),
t AS (SELECT payment_date::DATE AS payment_day, count(*) AS n, sum(amount) AS total FROM stage_payment GROUP BY 1)
SELECT payment_day, coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS stage_rows,
       coalesce(s.total, 0)::DECIMAL(20,2) AS source_amount, coalesce(t.total, 0)::DECIMAL(20,2) AS stage_amount,
       coalesce(s.n = t.n AND s.total = t.total, false) AS balanced
FROM s FULL JOIN t USING (payment_day)"""

OUTDATED_MONTHS = f"""
SELECT month_start, count(*) AS source_rows, count(*) FILTER (missing) AS missing_rows,
       count(*) FILTER (behind > 0) AS changed_rows, greatest(max(behind), 1)::INT AS merges_needed
FROM (
    SELECT date_trunc('month', s.payment_date)::DATE AS month_start, t.payment_id IS NULL AS missing,
           CASE WHEN missing THEN 0 ELSE len({changed_columns_sql("t", "s")}) END AS behind
    FROM payment s LEFT JOIN stage_payment t ON t.payment_id = s.payment_id)
GROUP BY month_start HAVING missing_rows + changed_rows > 0"""

PARTIALLY_UPDATED_PAYMENTS = f"""
WITH {AFTER_MARCH_LOAD},
ever_stored AS (FROM payment UNION FROM stage_payment_tmp UNION FROM stage_payment)
SELECT f.*, len({changed_columns_sql("f", "l")})::INT AS columns_behind,
       NOT EXISTS (FROM ever_stored e WHERE e.payment_id = f.payment_id AND e = f) AS mixed
FROM fact f JOIN landing l ON l.payment_id = f.payment_id WHERE f <> l"""

_LOGGED_ROWS = "logged AS (SELECT * FROM (SELECT DISTINCT * FROM payment_extract) JOIN extract_run USING (extract_id))"

LATE_PAYMENTS = f"""
WITH {_LOGGED_ROWS},
first_seen AS (SELECT * FROM logged QUALIFY extract_id = min(extract_id) OVER (PARTITION BY payment_id))
SELECT payment_id, f.extract_id AS first_extract_id, payment_date, count(*) AS missed_extracts,
       (f.exported_at::DATE - payment_date::DATE)::INT AS days_late
FROM first_seen f JOIN extract_run r
    ON r.extract_id < f.extract_id AND payment_date BETWEEN r.window_start AND r.window_end
    AND payment_date <= r.exported_at
GROUP BY ALL"""

STALE_OVERWRITES = f"""
WITH {_LOGGED_ROWS}
SELECT * FROM (
    SELECT o.extract_id, o.payment_id, n.extract_id AS newer_extract_id, {changed_columns_sql("o", "n")} AS changed_columns
    FROM logged o JOIN logged n
        ON n.payment_id = o.payment_id AND n.extract_id > o.extract_id AND n.loaded_at < o.loaded_at
    QUALIFY n.extract_id = max(n.extract_id) OVER (PARTITION BY o.extract_id, o.payment_id))
WHERE len(changed_columns) > 0"""

CHANGES_BETWEEN_EXTRACTS = f"""
WITH {_LOGGED_ROWS},
pairs AS (
    SELECT r.extract_id, max(p.extract_id) AS previous_extract_id
    FROM extract_run r JOIN extract_run p USING (window_start, window_end)
    WHERE p.extract_id < r.extract_id GROUP BY r.extract_id),
counted AS (
    SELECT *,
        (SELECT count(*) FROM logged WHERE extract_id = p.extract_id) AS later,
        (SELECT count(*) FROM logged WHERE extract_id = p.previous_extract_id) AS earlier,
        (SELECT count(*) FROM logged a JOIN logged b USING (payment_id)
         WHERE a.extract_id = p.extract_id AND b.extract_id = p.previous_extract_id) AS in_both,
        (SELECT count(*) FROM logged a JOIN logged b USING ({PAYMENT_SELECT_LIST})
         WHERE a.extract_id = p.extract_id AND b.extract_id = p.previous_extract_id) AS unchanged
    FROM pairs p)
SELECT extract_id, previous_extract_id, later - in_both AS added, earlier - in_both AS removed,
       in_both - unchanged AS changed, unchanged
FROM counted"""

PAYMENT_VERSIONS = f"""
WITH beginnings AS (
    SELECT * FROM (SELECT DISTINCT * FROM payment_extract)
    QUALIFY {VALUES_STRUCT} IS DISTINCT FROM lag({VALUES_STRUCT}) OVER (PARTITION BY payment_id ORDER BY extract_id))
SELECT payment_id, (row_number() OVER in_order)::INT AS version_no, {VALUE_SELECT_LIST}, extract_id AS from_extract_id,
       lead(extract_id) OVER in_order AS to_extract_id
FROM beginnings WINDOW in_order AS (PARTITION BY payment_id ORDER BY extract_id)"""

FACT_AS_OF_MID_MAY = f"""
WITH {_LOGGED_ROWS},
used AS (SELECT * FROM extract_run WHERE exported_at <= TIMESTAMP '2007-05-15'),
newest AS (
    SELECT * FROM logged SEMI JOIN used USING (extract_id)
    QUALIFY extract_id = max(extract_id) OVER (PARTITION BY payment_id))
SELECT {PAYMENT_SELECT_LIST}, extract_id FROM newest n
WHERE NOT EXISTS (
    FROM used u WHERE u.extract_id > n.extract_id AND n.payment_date BETWEEN u.window_start AND u.window_end)"""
