"""DuckDB SQL equivalents of the queries in :mod:`ledgerloom.queries.streams`."""

from ledgerloom.queries.common_sql import (
    ANSWERED_POLLS,
    FINAL_STATUS,
    FIRST_GOOD_RESPONSES,
    IS_FAILING,
    IS_REGISTERED,
    LAST_WRITES,
    ORDER_VALUES,
    RECEIPT_PATH,
    SUMMARY_MEASURES,
    build_feed_ctes,
    build_upsert_sql,
    build_summary_sql,
)
from ledgerloom.queries.feed_sql import LOAD_SNAPSHOTS
from ledgerloom.queries.ledger_sql import ORDER_STATES

STREAM_ORDER_UPSERT = LOAD_SNAPSHOTS

STREAM_CUSTOMER_SUMMARY = (
    f"SELECT * FROM {build_summary_sql(build_upsert_sql(LAST_WRITES))}"
)

_ANY_DIFFERENCE = " OR ".join(
    f"n.{name} IS DISTINCT FROM o.{name}" for name in ORDER_VALUES
)

STREAM_ORDER_CHANGES = f"""
WITH {ORDER_STATES}
SELECT n.batch_id, n.pos, n.partner_order_id, if(o.step IS NULL, 'insert', 'update') AS op,
       o.status AS old_status, n.status AS new_status,
       o.customer_code AS old_customer_code, n.customer_code AS new_customer_code,
       o.payment_amount AS old_payment_amount, n.payment_amount AS new_payment_amount
FROM states n
LEFT JOIN states o ON o.partner_order_id = n.partner_order_id AND o.step = n.step - 1
WHERE n.batch_id IS NOT NULL AND (o.step IS NULL OR {_ANY_DIFFERENCE})
"""

STREAM_FAILURE_ALERTS = f"""
SELECT partner_order_id, attempt, attempted_at, if(ok, 'recovered', 'first_failure') AS alert, error
FROM (SELECT DISTINCT *, NOT {IS_FAILING} AS starts_ok FROM download_attempts)
QUALIFY ok <> coalesce(lag(ok) OVER (PARTITION BY partner_order_id ORDER BY attempt), starts_ok)
"""

STREAM_RECEIPT_SYNC = f"""
WITH cycles AS (
    SELECT cycle_no, row_number() OVER (ORDER BY cycle_no) AS tries
    FROM receipt_responses GROUP BY cycle_no
)
SELECT partner_order_id, coalesce(tries, (SELECT count(*) FROM cycles)) AS attempts,
       cycle_no AS fetched_cycle,
       CASE WHEN cycle_no IS NOT NULL THEN {RECEIPT_PATH} END AS receipt_path,
       md5_hash, cycle_no IS NULL AS failing
FROM order_ledger
LEFT JOIN {FIRST_GOOD_RESPONSES} USING (document_url)
LEFT JOIN cycles USING (cycle_no)
WHERE {IS_FAILING} OR NOT {IS_REGISTERED}
"""

STREAM_RECEIPT_BACKLOG = f"""
SELECT customer_code, count(*) AS pending_orders,
       count(*) FILTER (coalesce(document_url, '') = '') AS without_url,
       min(created_at) AS oldest_created_at
FROM order_ledger WHERE NOT {IS_REGISTERED} GROUP BY customer_code
"""

STREAM_API_HEALTH = f"""
WITH judged AS (
    SELECT *, CASE WHEN {FINAL_STATUS} BETWEEN 200 AND 399 AND json_valid(payload)
                   THEN payload END AS answer
    FROM api_polls
)
SELECT request_id, polled_at::DATE AS poll_date, count(*) AS polls,
       count(*) FILTER (first_status = 401 AND token_renewed) AS renewals,
       count(answer) AS answered, count(*) - count(answer) AS failed,
       coalesce(sum(json_array_length(answer)), 0)::BIGINT AS received,
       max(polled_at) FILTER (answer IS NOT NULL) AS last_answered_at
FROM judged GROUP BY 1, 2
"""

CONTINUOUS_ORDER_SERVICE = f"""
WITH {build_feed_ctes(ANSWERED_POLLS)},
collected AS (
    SELECT *, {IS_REGISTERED} OR cycle_no IS NOT NULL AS documented,
           {IS_FAILING} OR EXISTS (SELECT 1 FROM receipt_responses) AS tried
    FROM loaded LEFT JOIN {FIRST_GOOD_RESPONSES} USING (document_url)
)
SELECT customer_code, {SUMMARY_MEASURES},
       count(*) FILTER (documented) AS with_receipt,
       count(*) FILTER (NOT documented AND tried) AS failing,
       count(*) FILTER (NOT documented AND NOT tried) AS waiting
FROM collected GROUP BY customer_code
"""
