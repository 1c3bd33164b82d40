"""DuckDB reference SQL for the queries in :mod:`ledgerloom.queries.feed`."""

from ledgerloom.queries.common_sql import (
    ANSWERED_POLLS,
    FINAL_STATUS,
    ORDER_COLUMNS,
    build_feed_ctes,
)

API_ORDER_SOURCE = f"""
WITH {build_feed_ctes(ANSWERED_POLLS)}
SELECT snapshot_id AS poll_id, request_id, pos, partner_order_id AS order_id FROM converted
"""

POLL_ORDER_API = f"""
SELECT poll_id, request_id,
       CASE WHEN first_status = 401 AND token_renewed THEN 2 ELSE 1 END AS sends,
       {FINAL_STATUS} AS final_status,
       CASE WHEN first_status = 401 AND token_renewed IS NOT TRUE THEN 'login_failed'
            WHEN final_status IS NULL THEN 'no_reply'
            WHEN final_status NOT BETWEEN 200 AND 399 THEN 'http_error'
            WHEN json_valid(payload) THEN 'landed'
            ELSE 'not_json' END AS outcome,
       CASE WHEN outcome = 'landed' THEN
           CASE WHEN json_type(payload) = 'ARRAY' THEN json_array_length(payload)::BIGINT END
       END AS received
FROM api_polls SEMI JOIN api_requests USING (request_id)
"""

SYNC_ORDERS_FROM_API = f"WITH {build_feed_ctes(ANSWERED_POLLS)} SELECT * FROM loaded"

SNAPSHOT_LANDING = """
SELECT snapshot_id, request_id, strlen(payload) AS payload_bytes, md5(payload) AS payload_md5
FROM order_snapshots WHERE payload IS NOT NULL
"""

# Excludes the ``record`` column because its JSON formatting is unspecified.
SNAPSHOT_RECORD_KINDS = f"""
WITH {build_feed_ctes()}
SELECT snapshot_id, pos,
       CASE WHEN faults = 'record' THEN 'not_object'
            WHEN partner_order_id IS NULL THEN 'keyless' ELSE 'keyed' END AS kind,
       partner_order_id AS order_id
FROM checked
"""

SNAPSHOT_QUARANTINE = f"""
WITH {build_feed_ctes()},
bad AS (
    SELECT snapshot_id, min(pos) AS first_bad_pos FROM checked WHERE faults IS NOT NULL GROUP BY 1
)
SELECT snapshot_id, request_id,
       CASE WHEN payload IS NULL THEN 'missing'
            WHEN NOT json_valid(payload) THEN 'malformed'
            WHEN items IS NULL THEN 'not_array' ELSE 'bad_record' END AS reason,
       strlen(payload) AS payload_bytes, len(items) AS records, first_bad_pos
FROM arrays LEFT JOIN bad USING (snapshot_id)
WHERE items IS NULL OR first_bad_pos IS NOT NULL
"""

VALIDATE_BATCH = f"""
WITH {build_feed_ctes()}
SELECT snapshot_id, pos, partner_order_id AS order_id, faults FROM checked WHERE faults IS NOT NULL
"""

FLATTEN_ORDERS = f"""
WITH {build_feed_ctes()}
SELECT snapshot_id, pos, {ORDER_COLUMNS}
FROM checked WHERE faults IS NULL AND partner_order_id IS NOT NULL
"""

DROP_KEYLESS = f"""
WITH {build_feed_ctes()}
SELECT snapshot_id, pos, partner_order_id AS order_id
FROM converted WHERE partner_order_id IS NOT NULL
"""

_JSON_TYPE_NAMES = """MAP {
    'NULL': 'null', 'BOOLEAN': 'boolean', 'VARCHAR': 'string', 'ARRAY': 'array',
    'OBJECT': 'object', 'BIGINT': 'number', 'UBIGINT': 'number', 'DOUBLE': 'number'
}"""

OPTIONAL_USER = f"""
WITH {build_feed_ctes()}
SELECT snapshot_id, pos, partner_order_id AS order_id,
       ({_JSON_TYPE_NAMES})[json_type(record, '$.responsible_user')] AS user_type,
       responsible_user_username
FROM converted WHERE partner_order_id IS NOT NULL
"""

NORMALIZE_TIMESTAMPS = f"""
WITH {build_feed_ctes()}
SELECT snapshot_id, pos, created_at, updated_at, created_bad, updated_bad
FROM checked WHERE partner_order_id IS NOT NULL
"""

NORMALIZE_AMOUNTS = f"""
WITH {build_feed_ctes()}
SELECT snapshot_id, pos, payment_amount,
       CASE WHEN amount_blank THEN 'blank'
            WHEN payment_amount IS NULL THEN 'bad' ELSE 'ok' END AS verdict
FROM converted WHERE partner_order_id IS NOT NULL
"""

LOAD_SNAPSHOTS = f"WITH {build_feed_ctes()} SELECT * FROM loaded"

_LAST_GOOD_RECORDS = """(
    SELECT * FROM judged WHERE faults IS NULL AND partner_order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY partner_order_id ORDER BY snapshot_id DESC, pos DESC) = 1
)"""

LOAD_SNAPSHOTS_LENIENT = f"""
WITH {build_feed_ctes()}, kept AS {_LAST_GOOD_RECORDS}
SELECT {ORDER_COLUMNS}, NOT sound AS rescued FROM kept
UNION ALL
SELECT {ORDER_COLUMNS}, false FROM order_ledger ANTI JOIN kept USING (partner_order_id)
"""

REPLAY_QUARANTINE = f"""
WITH {build_feed_ctes()}
SELECT snapshot_id, {ORDER_COLUMNS} FROM {_LAST_GOOD_RECORDS} WHERE NOT sound
"""

BATCH_METRICS = f"""
WITH {build_feed_ctes()},
applied AS (
    SELECT snapshot_id,
           row_number() OVER (PARTITION BY partner_order_id ORDER BY snapshot_id, pos) = 1
           AND partner_order_id NOT IN (SELECT partner_order_id FROM order_ledger) AS adds
    FROM judged WHERE sound AND partner_order_id IS NOT NULL
),
counts AS (
    SELECT snapshot_id, count(*) FILTER (adds) AS added, count(*) FILTER (NOT adds) AS updated
    FROM applied GROUP BY 1
)
SELECT snapshot_id,
       items IS NOT NULL
       AND snapshot_id NOT IN (SELECT snapshot_id FROM judged WHERE NOT sound) AS accepted,
       len(items) AS received, coalesce(added, 0) AS added, coalesce(updated, 0) AS updated
FROM arrays LEFT JOIN counts USING (snapshot_id)
"""

REJECTED_ORDER_LOSSES = f"""
WITH {build_feed_ctes()},
keyed AS (
    SELECT partner_order_id, snapshot_id,
           bool_or(sound) OVER (
               PARTITION BY partner_order_id ORDER BY snapshot_id DESC, pos DESC) AS made_good,
           bool_or(sound) OVER (PARTITION BY partner_order_id) AS ever_sound
    FROM judged WHERE partner_order_id IS NOT NULL
)
SELECT partner_order_id, count(*) AS lost_records,
       min(snapshot_id) AS first_snapshot_id, max(snapshot_id) AS last_snapshot_id,
       NOT bool_or(ever_sound)
       AND partner_order_id NOT IN (SELECT partner_order_id FROM order_ledger) AS never_loaded
FROM keyed WHERE NOT made_good GROUP BY partner_order_id
"""

POLL_OVERLAP_GAPS = f"""
WITH {build_feed_ctes()},
members AS (
    SELECT DISTINCT snapshot_id, request_id, partner_order_id
    FROM converted WHERE partner_order_id IS NOT NULL
),
polls AS (
    SELECT snapshot_id, request_id, count(*) AS order_count,
           lag(snapshot_id) OVER (PARTITION BY request_id ORDER BY snapshot_id) AS previous
    FROM members GROUP BY snapshot_id, request_id
)
SELECT p.snapshot_id, p.request_id, previous AS previous_snapshot_id, order_count,
       CASE WHEN previous IS NOT NULL THEN count(b.partner_order_id) END AS shared_orders,
       previous IS NOT NULL AND count(b.partner_order_id) = 0 AS possible_gap
FROM polls p
JOIN members a ON a.snapshot_id = p.snapshot_id
LEFT JOIN members b ON b.snapshot_id = previous AND b.partner_order_id = a.partner_order_id
GROUP BY p.snapshot_id, p.request_id, previous, order_count
"""

FEED_FIELD_CENSUS = f"""
WITH {build_feed_ctes()},
tops AS (
    SELECT landed_at, NULL::VARCHAR AS parent,
           unnest(json_keys(record)) AS member, unnest(json_extract(record, '$.*')) AS item
    FROM elements WHERE json_type(record) = 'OBJECT'
),
members AS (
    SELECT * FROM tops
    UNION ALL
    SELECT landed_at, member, unnest(json_keys(item)), unnest(json_extract(item, '$.*'))
    FROM tops WHERE json_type(item) = 'OBJECT'
)
SELECT parent, member, ({_JSON_TYPE_NAMES})[json_type(item)] AS json_type,
       count(*) AS occurrences, min(landed_at) AS first_seen, max(landed_at) AS last_seen,
       coalesce(regexp_full_match(member, CASE
           WHEN parent IS NULL THEN
               'order_id|internal_id|order_status|customer_code|aboutorder_info[1-5]|created_at|'
               || 'updated_at|payment_amount|partner|payment_details|additional_info|'
               || 'responsible_user'
           WHEN parent = 'partner' THEN 'internal_id|aboutpartner_info[1-3]'
           WHEN parent = 'payment_details' THEN 'internal_id|aboutpayment_info[12]'
           WHEN parent = 'additional_info' THEN 'document_url|aboutorder_info[67]'
           WHEN parent = 'responsible_user' THEN 'username' END), false) AS known
FROM members GROUP BY 1, 2, 3
"""
