"""DuckDB reference SQL for the queries in :mod:`ledgerloom.queries.receipts`."""

from ledgerloom.queries.common_sql import (
    ANSWERED_POLLS,
    EXTENSION,
    FIRST_GOOD_RESPONSES,
    GOOD_RESPONSES,
    IS_FAILING,
    IS_REGISTERED,
    PAID,
    RECEIPT_FOLDER,
    RECEIPT_PATH,
    SUMMARY_MEASURES,
    build_feed_ctes,
)
from ledgerloom.queries.feed_sql import POLL_ORDER_API

_WORK_COLUMNS = "partner_order_id, transaction_id, customer_code, document_url"
_FIRST_CYCLE = f"(SELECT * FROM {GOOD_RESPONSES} WHERE cycle_no = 1)"
_OUTCOME = """
    CASE WHEN coalesce(document_url, '') = '' THEN 'missing_url'
         WHEN NOT regexp_matches(lower(document_url), '^https?://') THEN 'bad_url'
         WHEN http_status IS NULL THEN 'connection'
         WHEN wait_ms > 30000 THEN 'timeout'
         WHEN http_status NOT BETWEEN 200 AND 399 THEN 'http_error' ELSE 'ok' END
"""

PENDING_RECEIPTS = f"SELECT {_WORK_COLUMNS} FROM order_ledger WHERE NOT {IS_REGISTERED}"

RETRY_CANDIDATES = f"SELECT {_WORK_COLUMNS} FROM order_ledger WHERE {IS_FAILING}"

RECEIPT_EXTENSIONS = (
    f"SELECT partner_order_id, {EXTENSION} AS extension FROM order_ledger"
)

RECEIPT_PATHS = f"""
SELECT partner_order_id, {RECEIPT_FOLDER} AS folder, {RECEIPT_PATH} AS receipt_path
FROM ({PENDING_RECEIPTS})
"""

RECEIPT_FETCH = f"""
WITH fetched AS (
    SELECT partner_order_id, http_status, coalesce(content, ''::BLOB) AS body,
           {_OUTCOME} AS outcome
    FROM ({PENDING_RECEIPTS})
    LEFT JOIN (SELECT * FROM receipt_responses WHERE cycle_no = 1) USING (document_url)
)
SELECT partner_order_id, outcome,
       CASE WHEN outcome IN ('ok', 'http_error') THEN http_status END AS http_status,
       CASE WHEN outcome = 'ok' THEN octet_length(body) END AS size_bytes,
       CASE WHEN outcome = 'ok' THEN md5(body) END AS md5_hash
FROM fetched
"""

RECEIPT_FILE_SINK = f"""
SELECT {RECEIPT_PATH} AS receipt_path, size_bytes, md5_hash
FROM order_ledger JOIN {_FIRST_CYCLE} USING (document_url)
WHERE {IS_FAILING} OR NOT {IS_REGISTERED}
"""

RECEIPT_REGISTER = f"""
SELECT partner_order_id, transaction_id, customer_code, {RECEIPT_PATH} AS receipt_path,
       TIMESTAMP '2025-08-01' AS added_at, md5_hash
FROM ({PENDING_RECEIPTS}) JOIN {_FIRST_CYCLE} USING (document_url)
"""

COLLECT_RECEIPTS = f"SELECT * FROM receipt_registry UNION ALL {RECEIPT_REGISTER}"

RESUME_RECEIPT_COLLECTION = f"""
WITH written AS (
    SELECT {RECEIPT_PATH} AS receipt_path, size_bytes, md5_hash
    FROM ({PENDING_RECEIPTS}) JOIN {_FIRST_CYCLE} USING (document_url)
)
SELECT receipt_path,
       CASE WHEN receipt_path IN (SELECT receipt_path FROM receipt_files)
            THEN 'replaced' ELSE 'created' END AS action,
       size_bytes, md5_hash
FROM written
UNION ALL
SELECT receipt_path, 'kept', octet_length(content), md5(content)
FROM receipt_files ANTI JOIN written USING (receipt_path)
"""

REFILE_RECEIPTS = f"""
WITH misplaced AS (
    SELECT receipt_path, partner_order_id, customer_code,
           {RECEIPT_FOLDER} || '/' || regexp_extract(receipt_path, '[^/]*$') AS target_path
    FROM (SELECT receipt_path, min(partner_order_id) AS partner_order_id
          FROM receipt_registry GROUP BY 1)
    JOIN order_ledger USING (partner_order_id)
    WHERE target_path <> receipt_path
)
SELECT misplaced.*,
       CASE WHEN modified_at IS NULL THEN 'missing'
            WHEN content IS NULL THEN 'unreadable'
            WHEN target_path IN (SELECT receipt_path FROM receipt_files)
              OR target_path IN (SELECT receipt_path FROM receipt_registry)
              OR count(content) OVER (PARTITION BY target_path ORDER BY receipt_path) > 1
            THEN 'blocked' ELSE 'moved' END AS action,
       md5(content) AS file_md5
FROM misplaced LEFT JOIN receipt_files USING (receipt_path)
"""

# The error log, excluding the ``message`` column because its wording is unspecified.
ERROR_CAUSES = f"""
WITH {build_feed_ctes(ANSWERED_POLLS)},
failures AS (
    SELECT 'import' AS stage, poll_id::VARCHAR AS subject, final_status AS http_status,
           CASE WHEN outcome <> 'landed' THEN outcome
                WHEN received IS NULL THEN 'not_array'
                WHEN poll_id IN (SELECT snapshot_id FROM judged WHERE NOT sound) THEN 'bad_record'
           END AS cause
    FROM ({POLL_ORDER_API})
    UNION ALL
    SELECT 'download', partner_order_id, http_status, nullif({_OUTCOME}, 'ok')
    FROM loaded LEFT JOIN (SELECT * FROM receipt_responses WHERE cycle_no = 1) USING (document_url)
    WHERE NOT {IS_REGISTERED} AND NOT {IS_FAILING}
)
SELECT stage, subject, cause, CASE WHEN cause = 'http_error' THEN http_status END AS http_status
FROM failures WHERE cause IS NOT NULL
"""

RECEIPT_RETRY_ROUNDS = f"""
WITH work AS (
    SELECT {IS_REGISTERED} AS registered, {IS_FAILING} AS listed, cycle_no AS succeeds_in
    FROM order_ledger LEFT JOIN {FIRST_GOOD_RESPONSES} USING (document_url)
    WHERE {IS_FAILING} OR NOT {IS_REGISTERED}
),
tries AS (
    SELECT cycle_no, registered, succeeds_in IS NOT DISTINCT FROM cycle_no AS ok,
           listed OR cycle_no > (SELECT min(cycle_no) FROM receipt_responses) AS was_failing
    FROM (SELECT DISTINCT cycle_no FROM receipt_responses)
    JOIN work ON succeeds_in IS NULL OR succeeds_in >= cycle_no
)
SELECT cycle_no, count(ok) AS attempted,
       count(*) FILTER (ok AND NOT was_failing) AS fresh_successes,
       count(*) FILTER (NOT ok AND NOT was_failing) AS first_failures,
       count(*) FILTER (ok AND was_failing) AS recovered,
       count(*) FILTER (NOT ok AND was_failing) AS repeat_failures,
       count(*) FILTER (NOT ok AND NOT registered) AS pending_after,
       count(*) FILTER (NOT ok) + (
           SELECT count(*) FROM failed_downloads ANTI JOIN order_ledger USING (partner_order_id)
       ) AS failing_after
FROM (SELECT DISTINCT cycle_no FROM receipt_responses) LEFT JOIN tries USING (cycle_no)
GROUP BY cycle_no
"""

ORDER_ACCOUNTING_RUN = f"""
WITH {build_feed_ctes()},
collected AS (
    SELECT *, {IS_REGISTERED} AS registered, md5_hash IS NOT NULL AS fetched
    FROM loaded LEFT JOIN {_FIRST_CYCLE} USING (document_url)
)
SELECT customer_code, {SUMMARY_MEASURES},
       count(*) FILTER (registered) AS had_receipt,
       count(*) FILTER (NOT registered AND fetched) AS new_receipts,
       count(*) FILTER (NOT registered AND NOT fetched) AS failed_receipts
FROM collected GROUP BY customer_code
"""

FAILURE_SET_UPDATE = f"""
WITH last_attempts AS (
    SELECT DISTINCT ON (partner_order_id) * FROM download_attempts ORDER BY attempt DESC
)
SELECT partner_order_id, NOT {IS_FAILING} AS is_new, error AS last_error
FROM last_attempts WHERE NOT ok
UNION ALL
SELECT partner_order_id, false, NULL
FROM failed_downloads ANTI JOIN download_attempts USING (partner_order_id)
"""

FAILURE_TRANSITIONS = """
WITH linked AS (
    SELECT *, lag(ok, 1, true) OVER (PARTITION BY partner_order_id ORDER BY attempt) AS was_ok
    FROM (SELECT DISTINCT * FROM download_attempts)
)
SELECT partner_order_id, attempt,
       CASE WHEN ok THEN if(was_ok, 'ok', 'recovered')
            ELSE if(was_ok, 'first_failure', 'repeat_failure') END AS label
FROM linked
"""

FAILURE_EPISODES = """
WITH stretches AS (
    SELECT *, sum(ok::INT) OVER (PARTITION BY partner_order_id ORDER BY attempt DESC) AS stretch
    FROM (SELECT DISTINCT * FROM download_attempts)
)
SELECT partner_order_id, min(attempt) AS first_attempt, count(*) FILTER (NOT ok) AS failures,
       first(attempted_at ORDER BY attempt) AS started_at,
       first(error ORDER BY attempt) AS first_error,
       first(error ORDER BY ok, attempt DESC) AS last_error,
       max(attempted_at) FILTER (ok) AS recovered_at
FROM stretches GROUP BY partner_order_id, stretch HAVING NOT bool_and(ok)
"""

REGISTRY_DEDUP = """
SELECT *, count(*) OVER (PARTITION BY partner_order_id) AS copies FROM receipt_registry
QUALIFY row_number() OVER (
    PARTITION BY partner_order_id
    ORDER BY added_at DESC, md5_hash NULLS LAST, receipt_path,
             transaction_id NULLS LAST, customer_code NULLS LAST) = 1
"""

RECEIPT_CHECKSUMS = """
SELECT receipt_path, octet_length(content) AS size_bytes, md5(content) AS file_md5,
       coalesce(claims, 0) AS registry_rows,
       CASE WHEN modified_at IS NULL THEN 'missing'
            WHEN claims IS NULL THEN 'unregistered'
            WHEN content IS NULL THEN 'unreadable'
            WHEN hashed = 0 THEN 'unhashed'
            WHEN list_contains(hashes, md5(content)) THEN 'ok' ELSE 'mismatch' END AS verdict
FROM receipt_files
FULL JOIN (
    SELECT receipt_path, count(*) AS claims, count(md5_hash) AS hashed, list(md5_hash) AS hashes
    FROM receipt_registry GROUP BY 1
) USING (receipt_path)
"""

REPAIR_RECEIPTS = f"""
SELECT DISTINCT partner_order_id, receipt_path, claim.md5_hash AS registered_md5, verdict AS damage,
       CASE WHEN {_OUTCOME} <> 'ok' THEN {_OUTCOME}
            WHEN md5(coalesce(content, ''::BLOB)) = claim.md5_hash THEN 'restored'
            ELSE 'changed_at_host' END AS outcome
FROM receipt_registry claim
JOIN ({RECEIPT_CHECKSUMS}) USING (receipt_path)
JOIN order_ledger USING (partner_order_id)
LEFT JOIN (SELECT * FROM receipt_responses WHERE cycle_no = 1) USING (document_url)
WHERE verdict IN ('missing', 'unreadable', 'mismatch') AND claim.md5_hash IS NOT NULL
"""

MISFILED_RECEIPTS = f"""
SELECT DISTINCT partner_order_id, receipt_path, expected_path,
       CASE WHEN expected_path IS NULL THEN 'order_gone'
            WHEN regexp_replace(receipt_path, '[^/]*$', '')
                 <> regexp_replace(expected_path, '[^/]*$', '') THEN 'folder'
            ELSE 'file_name' END AS reason
FROM receipt_registry
LEFT JOIN (SELECT partner_order_id, {RECEIPT_PATH} AS expected_path FROM order_ledger)
    USING (partner_order_id)
WHERE receipt_path IS DISTINCT FROM expected_path
"""

DUPLICATE_RECEIPTS = """
WITH uses AS (
    SELECT md5_hash, partner_order_id, min(added_at) AS first_added_at
    FROM receipt_registry WHERE md5_hash IS NOT NULL GROUP BY 1, 2
)
SELECT *, count(*) OVER (PARTITION BY md5_hash) AS order_count,
       first_value(partner_order_id) OVER (
           PARTITION BY md5_hash ORDER BY first_added_at, partner_order_id) AS original_order_id
FROM uses QUALIFY order_count > 1
"""

RECEIPT_CONTENT_CHECK = r"""
SELECT regexp_extract(receipt_path, '\.[^./]*$') AS extension,
       CASE WHEN content IS NULL THEN 'unreadable'
            WHEN octet_length(content) = 0 THEN 'empty'
            WHEN hex(content) LIKE '25504446%' THEN 'pdf'
            WHEN hex(content) LIKE '89504E47%' THEN 'png'
            WHEN hex(content) LIKE 'FFD8FF%' THEN 'jpeg'
            WHEN hex(content) LIKE '1F8B%' THEN 'gzip'
            WHEN hex(content) LIKE '3C%' THEN 'markup' ELSE 'other' END AS content_kind,
       count(*) AS file_count,
       coalesce(sum(octet_length(content)), 0)::BIGINT AS total_bytes,
       coalesce(max(octet_length(content)), 0) AS largest_bytes
FROM receipt_files GROUP BY 1, 2
"""

CUSTOMER_RECEIPT_COVERAGE = f"""
SELECT customer_code, count(*) AS total_orders, count(*) FILTER (registered) AS with_receipt,
       count(*) FILTER (NOT registered AND listed) AS failing,
       count(*) FILTER (NOT registered AND NOT listed) AS waiting,
       count(*) FILTER (NOT registered AND status = 1) AS undocumented_orders,
       coalesce(sum({PAID}) FILTER (NOT registered), 0)::DECIMAL(28, 2) AS undocumented_amount
FROM (SELECT *, {IS_REGISTERED} AS registered, {IS_FAILING} AS listed FROM order_ledger)
GROUP BY customer_code
"""
