"""DuckDB reference SQL for the queries in :mod:`ledgerloom.queries.customers`."""

from ledgerloom.queries.common_sql import (
    LAST_WRITES,
    build_upsert_sql,
    build_summary_sql,
)
from ledgerloom.queries.ledger_sql import KNOWN_ORDERS, MERGE_WITH_DELETES, NEW_ORDERS


def _build_refresh_sql(orders_after: str, affected_keys: str) -> str:
    """Build a query for the summary with ``affected_keys`` recomputed from ``orders_after``."""
    return f"""
    WITH affected AS ({affected_keys})
    SELECT s.*, true AS refreshed FROM {build_summary_sql(orders_after)} s
    SEMI JOIN affected a ON a.customer_code IS NOT DISTINCT FROM s.customer_code
    UNION ALL
    SELECT s.*, false FROM customer_stats s
    ANTI JOIN affected a ON a.customer_code IS NOT DISTINCT FROM s.customer_code
    """


CUSTOMER_SUMMARY = f"SELECT * FROM {build_summary_sql('order_ledger')}"

MAINTAIN_CUSTOMER_SUMMARY = f"""
WITH merged AS ({MERGE_WITH_DELETES}) SELECT * FROM {build_summary_sql("merged")}
"""

REFRESH_ON_INSERT = _build_refresh_sql(
    build_upsert_sql(NEW_ORDERS), f"SELECT customer_code FROM {NEW_ORDERS}"
)

REFRESH_ON_UPDATE = _build_refresh_sql(
    build_upsert_sql(KNOWN_ORDERS),
    f"""SELECT customer_code FROM {KNOWN_ORDERS}
        UNION
        SELECT customer_code FROM order_ledger SEMI JOIN order_batches USING (partner_order_id)""",
)

REFRESH_ON_DELETE = _build_refresh_sql(
    "(SELECT * FROM order_ledger ANTI JOIN order_deletes USING (partner_order_id))",
    "SELECT customer_code FROM order_ledger SEMI JOIN order_deletes USING (partner_order_id)",
)

_ACTIVE = (
    "SELECT customer_code FROM order_ledger WHERE updated_at >= TIMESTAMP '2025-06-01'"
)

UPSERT_CUSTOMERS = f"""
SELECT m.* EXCLUDE (refreshed),
       CASE WHEN NOT refreshed THEN 'kept'
            WHEN s.total_orders IS NULL THEN 'inserted' ELSE 'replaced' END AS action
FROM ({_build_refresh_sql("order_ledger", _ACTIVE)}) m
LEFT JOIN customer_stats s ON s.customer_code IS NOT DISTINCT FROM m.customer_code
"""

RESUME_ORDER_LOAD = f"""
SELECT *, total_orders AS ledger_orders FROM {build_summary_sql(build_upsert_sql(LAST_WRITES))}
"""

_EXACT_MEASURES = "completed_orders last_order lastcompleted_order maxamount minamount total_orders".split()
_DIFFERING_MEASURES = ", ".join(
    f"CASE WHEN s.{name} IS DISTINCT FROM l.{name} THEN '{name}' END"
    for name in _EXACT_MEASURES
)

CUSTOMER_SUMMARY_DRIFT = f"""
SELECT * FROM (
    SELECT coalesce(s.customer_code, l.customer_code) AS customer_code,
           CASE WHEN s.total_orders IS NULL THEN 'missing'
                WHEN l.total_orders IS NULL THEN 'orphan' ELSE 'stale' END AS drift,
           CASE WHEN drift = 'stale' THEN concat_ws(',',
               CASE WHEN (s.avgamount IS NULL) <> (l.avgamount IS NULL)
                      OR abs(s.avgamount - l.avgamount) > 0.000001 THEN 'avgamount' END,
               {_DIFFERING_MEASURES}) END AS measures,
           s.total_orders AS stored_orders, coalesce(l.total_orders, 0) AS ledger_orders
    FROM customer_stats s
    FULL JOIN {build_summary_sql("order_ledger")} l ON s.customer_code IS NOT DISTINCT FROM l.customer_code
) WHERE measures IS DISTINCT FROM ''
"""

LINKED_CUSTOMER_CODES = """
WITH RECURSIVE seen AS (
    SELECT partner_order_id, customer_code FROM order_ledger
    UNION SELECT partner_order_id, customer_code FROM order_batches
    UNION SELECT partner_order_id, customer_code FROM receipt_registry
),
links AS (
    SELECT DISTINCT a.customer_code AS code, b.customer_code AS other
    FROM seen a JOIN seen b USING (partner_order_id) WHERE a.customer_code <> b.customer_code
),
reached(code, origin) AS (
    SELECT code, code FROM links GROUP BY code HAVING code < min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (code) WHERE other > origin
),
grouped AS (SELECT code, min(origin) AS group_code FROM reached GROUP BY code)
SELECT code AS customer_code, group_code,
       count(*) OVER (PARTITION BY group_code) AS group_size, direct_links
FROM grouped JOIN (SELECT code, count(*) AS direct_links FROM links GROUP BY code) USING (code)
"""
