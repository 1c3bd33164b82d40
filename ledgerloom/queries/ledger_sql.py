"""DuckDB reference SQL for the queries in :mod:`ledgerloom.queries.ledger`."""

from ledgerloom.queries.common_sql import (
    IS_REGISTERED,
    LAST_WRITES,
    NUMERIC_ID,
    ORDER_COLUMNS,
    ORDER_VALUES,
    PAID,
    build_upsert_sql,
    build_summary_sql,
)

# All versions of each order, numbered by ``step``. The ledger row, if any, comes first.
ORDER_STATES = """
states AS (
    SELECT *, row_number() OVER (
        PARTITION BY partner_order_id ORDER BY batch_id NULLS FIRST, pos) AS step
    FROM (SELECT DISTINCT * FROM order_batches UNION ALL BY NAME SELECT * FROM order_ledger)
)"""

TABLE_SCAN = f"""
SELECT partner_order_id, transaction_id, customer_code, document_url, {IS_REGISTERED} AS registered
FROM order_ledger
"""

LAST_WRITE_WINS = f"""
SELECT batch_id, pos, {ORDER_COLUMNS}, writes
FROM {LAST_WRITES}
JOIN (
    SELECT partner_order_id, count(DISTINCT (batch_id, pos)) AS writes FROM order_batches GROUP BY 1
) USING (partner_order_id)
"""

CLASSIFY_ORDERS = """
SELECT DISTINCT partner_order_id,
       partner_order_id IN (SELECT partner_order_id FROM order_ledger) AS is_known
FROM order_batches
"""

_DIFFERING_NAMES = ", ".join(
    f"CASE WHEN w.{name} IS DISTINCT FROM l.{name} THEN '{name}' END"
    for name in sorted(ORDER_VALUES)
)

CHANGED_ORDERS = f"""
WITH compared AS (
    SELECT w.partner_order_id, l.partner_order_id IS NULL AS is_new,
           concat_ws(',', {_DIFFERING_NAMES}) AS differing
    FROM {LAST_WRITES} w LEFT JOIN order_ledger l ON l.partner_order_id = w.partner_order_id
)
SELECT partner_order_id,
       CASE WHEN is_new THEN 'insert' WHEN differing = '' THEN 'unchanged' ELSE 'update' END AS op,
       CASE WHEN op = 'update' THEN differing END AS changed_columns
FROM compared
"""

NEW_ORDERS = (
    f"(SELECT * FROM {LAST_WRITES} ANTI JOIN order_ledger USING (partner_order_id))"
)
KNOWN_ORDERS = (
    f"(SELECT * FROM {LAST_WRITES} SEMI JOIN order_ledger USING (partner_order_id))"
)

INSERT_NEW = f"SELECT * FROM {build_upsert_sql(NEW_ORDERS)}"

UPDATE_MATCHED = f"SELECT * FROM {build_upsert_sql(KNOWN_ORDERS)}"

UPSERT_ORDERS = f"SELECT * FROM {build_upsert_sql(LAST_WRITES)}"

LEDGER_COMMIT = UPSERT_ORDERS

SYNC_LIVE_DATABASE = f"""
WITH synced AS ({UPSERT_ORDERS})
SELECT synced.*,
       CASE op WHEN 'insert' THEN 'inserted' WHEN 'update' THEN 'updated' ELSE 'kept' END AS action,
       completed_orders, total_orders
FROM synced
LEFT JOIN ({CHANGED_ORDERS}) USING (partner_order_id)
JOIN {build_summary_sql("synced")} c ON c.customer_code IS NOT DISTINCT FROM synced.customer_code
"""

MERGE_WITH_DELETES = f"""
SELECT {ORDER_COLUMNS} FROM {LAST_WRITES} w
WHERE NOT EXISTS (
    SELECT 1 FROM order_deletes d
    WHERE d.partner_order_id = w.partner_order_id AND d.deleted_at >= w.received_at
)
UNION ALL
SELECT {ORDER_COLUMNS} FROM order_ledger
ANTI JOIN order_batches USING (partner_order_id)
ANTI JOIN order_deletes USING (partner_order_id)
"""

LEDGER_AS_OF = f"""
WITH counted AS (
    SELECT * FROM order_batches
    QUALIFY max(received_at) OVER (PARTITION BY batch_id) <= TIMESTAMP '2025-07-08'
),
writes AS (
    SELECT * FROM counted
    QUALIFY row_number() OVER (PARTITION BY partner_order_id ORDER BY batch_id DESC, pos DESC) = 1
)
SELECT {ORDER_COLUMNS}, batch_id AS source_batch_id FROM writes
UNION ALL
SELECT {ORDER_COLUMNS}, NULL FROM order_ledger ANTI JOIN writes USING (partner_order_id)
"""

DATABASE_ROUND_TRIP = """
SELECT partner_order_id, transaction_id, customer_code, document_url, updated_at, payment_amount,
       coalesce(registry_rows, 0) AS registry_rows, last_added_at
FROM order_ledger
LEFT JOIN (
    SELECT partner_order_id, count(*) AS registry_rows, max(added_at) AS last_added_at
    FROM receipt_registry GROUP BY 1
) USING (partner_order_id)
"""

_SELECTED_ORDERS = f"""
bodies AS (
    SELECT request_id, CASE WHEN json_valid(body) THEN body END AS body FROM api_requests
),
requests AS (
    SELECT request_id, json_extract_string(body, '$.filter.payment_method_id') AS wanted,
           CASE WHEN json_type(body, '$.limit.last_id') IN ('BIGINT', 'UBIGINT')
                THEN json_extract_string(body, '$.limit.last_id')::HUGEINT ELSE 0 END AS last_id
    FROM bodies WHERE json_type(body) = 'OBJECT'
),
selected AS (
    SELECT *, {NUMERIC_ID} AS id
    FROM requests JOIN order_ledger ON wanted IS NULL OR wanted = payment_method_id
)"""

PAYMENT_METHOD_FILTER = f"""
WITH {_SELECTED_ORDERS}
SELECT request_id, partner_order_id, payment_method_id, status, customer_code, created_at,
       payment_amount
FROM selected
"""

LATEST_PAGE = f"""
WITH {_SELECTED_ORDERS}
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY id DESC, partner_order_id)::INT
           AS page_pos,
       partner_order_id, transaction_id, status, customer_code, payment_method_id, payment_amount
FROM selected WHERE id IS NOT NULL AND (last_id <= 0 OR id < last_id)
QUALIFY page_pos <= 512
"""

BACKFILL_PAGE_PLAN = f"""
WITH numbered AS (SELECT payment_method_id, {NUMERIC_ID} AS id FROM order_ledger),
paged AS (
    SELECT *, (dense_rank() OVER (PARTITION BY payment_method_id ORDER BY id DESC) + 511) // 512
        AS page_no
    FROM numbered WHERE id IS NOT NULL
)
SELECT payment_method_id, page_no,
       lag(min(id), 1, 0) OVER (PARTITION BY payment_method_id ORDER BY page_no) AS last_id,
       max(id) AS highest_id, min(id) AS lowest_id, count(*) AS order_count
FROM paged GROUP BY payment_method_id, page_no
"""

ORDER_STATUS_HISTORY = f"""
WITH {ORDER_STATES},
islands AS (
    SELECT *, step - row_number() OVER (PARTITION BY partner_order_id, status ORDER BY step)
        AS island
    FROM states
),
periods AS (
    SELECT partner_order_id, status, min(step) AS step,
           first(received_at ORDER BY step) AS valid_from, count(batch_id) AS writes
    FROM islands GROUP BY partner_order_id, status, island
)
SELECT partner_order_id, (row_number() OVER in_order)::INT AS period_no, status, valid_from,
       lead(valid_from) OVER in_order AS valid_to, writes
FROM periods WINDOW in_order AS (PARTITION BY partner_order_id ORDER BY step)
"""

STALE_OVERWRITES = f"""
WITH {ORDER_STATES}
SELECT n.batch_id, n.pos, n.partner_order_id, n.updated_at, o.updated_at AS replaced_updated_at,
       n.status, o.status AS replaced_status, later.step IS NULL AS is_last
FROM states n
JOIN states o ON o.partner_order_id = n.partner_order_id AND o.step = n.step - 1
LEFT JOIN states later ON later.partner_order_id = n.partner_order_id AND later.step = n.step + 1
WHERE n.updated_at < o.updated_at
"""

_COLUMN_PROFILES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name,
               count(*) FILTER (o.{name} IS NULL AND n.{name} IS NOT NULL) AS filled,
               count(*) FILTER (o.{name} IS NOT NULL AND n.{name} IS NULL) AS erased,
               count(*) FILTER (o.{name} <> n.{name}) AS altered,
               count(*) FILTER (o.{name} IS NOT DISTINCT FROM n.{name}) AS unchanged
        FROM states n
        JOIN states o ON o.partner_order_id = n.partner_order_id AND o.step = n.step - 1"""
    for name in ORDER_VALUES
)

FIELD_CHANGE_PROFILE = f"WITH {ORDER_STATES} {_COLUMN_PROFILES}"

SHARED_TRANSACTIONS = f"""
SELECT transaction_id, count(*) AS order_count, count(*) FILTER (status = 1) AS completed_orders,
       count(DISTINCT customer_code) + bool_or(customer_code IS NULL)::BIGINT AS customers,
       sum({PAID})::DECIMAL(28, 2) AS completed_amount,
       min(partner_order_id) AS first_order_id, max(partner_order_id) AS last_order_id
FROM order_ledger WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

PARTNER_DAILY_SUMMARY = f"""
SELECT created_at::DATE AS order_date, partner_id, payment_method_id,
       count(*) AS total_orders, count(*) FILTER (status = 1) AS completed_orders,
       sum({PAID})::DECIMAL(28, 2) AS completed_amount,
       min({PAID}) AS minamount, max({PAID}) AS maxamount,
       sum({PAID})::DOUBLE / count({PAID}) AS avgamount
FROM {build_upsert_sql(LAST_WRITES)} GROUP BY 1, 2, 3
"""
