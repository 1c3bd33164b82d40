"""DuckDB SQL fragments shared by the reference queries.

The SQL deliberately imports nothing from the Spark code, so that the tests compare two independent
implementations of each query.
"""

ORDER_VALUES = """
    transaction_id status customer_code aboutorder_info1 aboutorder_info2 aboutorder_info3
    aboutorder_info4 aboutorder_info5 document_url aboutorder_info6 aboutorder_info7 partner_id
    aboutpartner_info1 aboutpartner_info2 aboutpartner_info3 payment_method_id aboutpayment_info1
    aboutpayment_info2 created_at updated_at payment_amount responsible_user_username
""".split()

ORDER_COLUMNS = ", ".join(["partner_order_id", *ORDER_VALUES])

PAID = "CASE WHEN status = 1 THEN payment_amount END"

SUMMARY_MEASURES = f"""
    count(*) FILTER (status = 1) AS completed_orders,
    count(*) AS total_orders,
    max(updated_at) FILTER (status = 1) AS lastcompleted_order,
    max(created_at) AS last_order,
    min({PAID}) AS minamount,
    max({PAID}) AS maxamount,
    sum({PAID})::DOUBLE / count({PAID}) AS avgamount
"""

NUMERIC_ID = """
    CASE WHEN regexp_full_match(transaction_id, '[0-9]{1,18}')
         THEN try_cast(transaction_id AS BIGINT) END
"""

LAST_WRITES = """(
    SELECT * FROM order_batches
    QUALIFY row_number() OVER (PARTITION BY partner_order_id ORDER BY batch_id DESC, pos DESC) = 1
)"""

FINAL_STATUS = """
    CASE WHEN first_status = 401 AND token_renewed THEN resend_status ELSE first_status END
"""

ANSWERED_POLLS = f"""(
    SELECT poll_id AS snapshot_id, request_id, payload
    FROM api_polls SEMI JOIN api_requests USING (request_id)
    WHERE {FINAL_STATUS} BETWEEN 200 AND 399
)"""

EXTENSION = r"""
    coalesce(nullif(regexp_extract(
        ltrim(split_part(regexp_extract(regexp_extract(
            document_url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)', 1
        ), '[^/]*$'), ';', 1), '.'),
        '\.[^.]*$'), ''), '.dat')
"""

RECEIPT_FOLDER = r"""
    '/data/receipts/'
    || replace(replace(replace(
        coalesce(customer_code, 'None'), '%', '%25'), '/', '%2F'), '\', '%5C')
    || '_receipts'
"""

RECEIPT_PATH = rf"""
    {RECEIPT_FOLDER} || '/'
    || replace(replace(replace(partner_order_id, '%', '%25'), '/', '%2F'), '\', '%5C')
    || '_receipt' || {EXTENSION}
"""

IS_REGISTERED = "partner_order_id IN (SELECT partner_order_id FROM receipt_registry)"
IS_FAILING = "partner_order_id IN (SELECT partner_order_id FROM failed_downloads)"

GOOD_RESPONSES = """(
    SELECT document_url, cycle_no,
           octet_length(coalesce(content, ''::BLOB)) AS size_bytes,
           md5(coalesce(content, ''::BLOB)) AS md5_hash
    FROM receipt_responses
    WHERE (document_url ILIKE 'http://%' OR document_url ILIKE 'https://%')
      AND wait_ms <= 30000 AND http_status BETWEEN 200 AND 399
)"""

FIRST_GOOD_RESPONSES = f"""(
    SELECT * FROM {GOOD_RESPONSES} QUALIFY cycle_no = min(cycle_no) OVER (PARTITION BY document_url)
)"""


def build_summary_sql(orders: str) -> str:
    """Build a subquery that aggregates the ``orders`` relation into the customer summary."""
    return f"(SELECT customer_code, {SUMMARY_MEASURES} FROM {orders} GROUP BY customer_code)"


def build_upsert_sql(writes: str) -> str:
    """Build a subquery for the ledger after upserting ``writes``, which has one row per order."""
    return f"""(
        SELECT {ORDER_COLUMNS} FROM {writes}
        UNION ALL
        SELECT {ORDER_COLUMNS} FROM order_ledger ANTI JOIN {writes} USING (partner_order_id)
    )"""


def _text(path: str) -> str:
    return f"json_extract_string(record, '$.{path}')"


def _json_type(path: str) -> str:
    return f"json_type(record, '$.{path}')"


def _is_blank(path: str) -> str:
    return f"""CASE
        WHEN {_text(path)} IS NULL THEN true
        WHEN {_json_type(path)} = 'VARCHAR' THEN {_text(path)} = ''
        WHEN {_json_type(path)} IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast({_text(path)} AS DOUBLE) = 0
        ELSE {_text(path)} IN ('false', '[]', '{{}}') END"""


def _parse_timestamp(path: str) -> str:
    prefix = f"replace(left({_text(path)}, 19), 'T', ' ')"
    return rf"""CASE WHEN regexp_full_match({prefix}, '\d\d\d\d-\d\d-\d\d( \d\d:\d\d:\d\d)?')
        THEN try_strptime({prefix}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) END"""


def _non_object_error(path: str) -> str:
    return f"CASE WHEN {_json_type(path)} <> 'OBJECT' THEN '{path}' END"


def build_feed_ctes(snapshots: str = "order_snapshots") -> str:
    """Build the CTEs that parse, validate and upsert ``snapshots`` into the ``loaded`` ledger."""
    return rf"""
    arrays AS (
        SELECT *, CASE WHEN json_valid(payload) THEN
                      CASE WHEN json_type(payload) = 'ARRAY' THEN json_extract(payload, '$[*]') END
                  END AS items
        FROM {snapshots}
    ),
    elements AS (
        SELECT * EXCLUDE (payload, items),
               (generate_subscripts(items, 1) - 1)::INT AS pos, unnest(items) AS record
        FROM arrays
    ),
    converted AS (
        SELECT *,
            {_text("order_id")} AS partner_order_id,
            {_text("internal_id")} AS transaction_id,
            CASE WHEN regexp_full_match({_text("order_status")}, '[+-]?\d+')
                 THEN try_cast({_text("order_status")} AS INT) END AS status,
            {_text("customer_code")} AS customer_code,
            {_text("aboutorder_info1")} AS aboutorder_info1,
            {_text("aboutorder_info2")} AS aboutorder_info2,
            {_text("aboutorder_info3")} AS aboutorder_info3,
            {_text("aboutorder_info4")} AS aboutorder_info4,
            {_text("aboutorder_info5")} AS aboutorder_info5,
            {_text("additional_info.document_url")} AS document_url,
            {_text("additional_info.aboutorder_info6")} AS aboutorder_info6,
            {_text("additional_info.aboutorder_info7")} AS aboutorder_info7,
            {_text("partner.internal_id")} AS partner_id,
            {_text("partner.aboutpartner_info1")} AS aboutpartner_info1,
            {_text("partner.aboutpartner_info2")} AS aboutpartner_info2,
            {_text("partner.aboutpartner_info3")} AS aboutpartner_info3,
            {_text("payment_details.internal_id")} AS payment_method_id,
            {_text("payment_details.aboutpayment_info1")} AS aboutpayment_info1,
            {_text("payment_details.aboutpayment_info2")} AS aboutpayment_info2,
            {_parse_timestamp("created_at")} AS created_at,
            {_parse_timestamp("updated_at")} AS updated_at,
            {_is_blank("payment_amount")} AS amount_blank,
            CASE WHEN NOT amount_blank AND regexp_full_match(
                          {_text("payment_amount")}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 THEN try_cast(trim({_text("payment_amount")}) AS DECIMAL(18, 2))
            END AS payment_amount,
            {_text("responsible_user.username")} AS responsible_user_username
        FROM elements
    ),
    checked AS (
        SELECT *,
            created_at IS NULL AND NOT {_is_blank("created_at")} AS created_bad,
            updated_at IS NULL AND NOT {_is_blank("updated_at")} AS updated_bad,
            CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'record'
                 WHEN partner_order_id IS NOT NULL THEN nullif(concat_ws(',',
                     {_non_object_error("additional_info")},
                     CASE WHEN created_bad THEN 'created_at' END,
                     CASE WHEN status IS NULL AND {_text("order_status")} IS NOT NULL
                          THEN 'order_status' END,
                     {_non_object_error("partner")},
                     CASE WHEN payment_amount IS NULL AND NOT amount_blank
                          THEN 'payment_amount' END,
                     {_non_object_error("payment_details")},
                     CASE WHEN updated_bad THEN 'updated_at' END), '')
            END AS faults
        FROM converted
    ),
    judged AS (
        SELECT *, count(faults) OVER (PARTITION BY snapshot_id) = 0 AS sound FROM checked
    ),
    winners AS (
        SELECT * FROM judged WHERE sound AND partner_order_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY partner_order_id ORDER BY snapshot_id DESC, pos DESC) = 1
    ),
    loaded AS {build_upsert_sql("winners")}
    """
