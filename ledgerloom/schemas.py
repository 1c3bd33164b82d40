"""Schemas of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()

ORDER_KEY = "partner_order_id"
CUSTOMER_KEY = "customer_code"


def build_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``schemas`` followed by the named ``columns``."""
    fields = [field for schema in schemas for field in schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Ledger columns in storage order: name, data type and source field path in the API record.
LEDGER_FIELDS = (
    ("partner_order_id", STRING, "order_id"),
    ("transaction_id", STRING, "internal_id"),
    ("status", INT, "order_status"),
    ("customer_code", STRING, "customer_code"),
    ("aboutorder_info1", STRING, "aboutorder_info1"),
    ("aboutorder_info2", STRING, "aboutorder_info2"),
    ("aboutorder_info3", STRING, "aboutorder_info3"),
    ("aboutorder_info4", STRING, "aboutorder_info4"),
    ("aboutorder_info5", STRING, "aboutorder_info5"),
    ("document_url", STRING, "additional_info.document_url"),
    ("aboutorder_info6", STRING, "additional_info.aboutorder_info6"),
    ("aboutorder_info7", STRING, "additional_info.aboutorder_info7"),
    ("partner_id", STRING, "partner.internal_id"),
    ("aboutpartner_info1", STRING, "partner.aboutpartner_info1"),
    ("aboutpartner_info2", STRING, "partner.aboutpartner_info2"),
    ("aboutpartner_info3", STRING, "partner.aboutpartner_info3"),
    ("payment_method_id", STRING, "payment_details.internal_id"),
    ("aboutpayment_info1", STRING, "payment_details.aboutpayment_info1"),
    ("aboutpayment_info2", STRING, "payment_details.aboutpayment_info2"),
    ("created_at", TIMESTAMP_NTZ, "created_at"),
    ("updated_at", TIMESTAMP_NTZ, "updated_at"),
    ("payment_amount", MONEY, "payment_amount"),
    ("responsible_user_username", STRING, "responsible_user.username"),
)

LEDGER = build_schema(**{name: dtype for name, dtype, _ in LEDGER_FIELDS})
LEDGER_COLUMNS = tuple(LEDGER.names)
LEDGER_VALUES = tuple(name for name in LEDGER_COLUMNS if name != ORDER_KEY)

BATCHES = build_schema(
    build_schema(batch_id=LONG, pos=INT, received_at=TIMESTAMP_NTZ), LEDGER
)
BATCH_ORDER = ("batch_id", "pos")
DELETES = build_schema(partner_order_id=STRING, deleted_at=TIMESTAMP_NTZ)

REQUESTS = build_schema(request_id=LONG, body=STRING)
SNAPSHOTS = build_schema(
    snapshot_id=LONG, request_id=LONG, landed_at=TIMESTAMP_NTZ, payload=STRING
)
RECORDED_POLLS = build_schema(
    poll_id=LONG,
    request_id=LONG,
    polled_at=TIMESTAMP_NTZ,
    first_status=INT,
    token_renewed=BOOLEAN,
    resend_status=INT,
    payload=STRING,
)

SUMMARY = build_schema(
    customer_code=STRING,
    completed_orders=LONG,
    total_orders=LONG,
    lastcompleted_order=TIMESTAMP_NTZ,
    last_order=TIMESTAMP_NTZ,
    minamount=MONEY,
    maxamount=MONEY,
    avgamount=DOUBLE,
)
SUMMARY_MEASURES = tuple(name for name in SUMMARY.names if name != CUSTOMER_KEY)

REGISTRY = build_schema(
    partner_order_id=STRING,
    transaction_id=STRING,
    customer_code=STRING,
    receipt_path=STRING,
    added_at=TIMESTAMP_NTZ,
    md5_hash=STRING,
)
RECEIPT_WORK = build_schema(
    partner_order_id=STRING,
    transaction_id=STRING,
    customer_code=STRING,
    document_url=STRING,
)
RECEIPT_FILES = build_schema(
    receipt_path=STRING, modified_at=TIMESTAMP_NTZ, content=BINARY
)
RECORDED_DOCUMENTS = build_schema(
    document_url=STRING, cycle_no=INT, http_status=INT, wait_ms=INT, content=BINARY
)
DOWNLOAD_LOG = build_schema(
    partner_order_id=STRING,
    attempt=LONG,
    attempted_at=TIMESTAMP_NTZ,
    document_url=STRING,
    ok=BOOLEAN,
    error=STRING,
)
FAILURE_SET = build_schema(partner_order_id=STRING)
