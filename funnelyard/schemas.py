"""Explicit schemas and shared constants for the source tables.

Explicit schemas avoid an inference pass and turn a type change into an error. Dates are raw,
manually entered strings here; `functions.dates.parse_date_columns` converts them to dates.
"""

from collections.abc import Collection

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
LONG = LongType()
TIMESTAMP_NTZ = TimestampNTZType()

STAGES = ("sent", "opened", "clicked", "converted")
RESPONSES = STAGES[1:]
CONTACT_KEY = ["campaign_id", "customer_id"]
CUSTOMER_ATTRIBUTES = ["customer_segment", "loyalty_member"]
DATE_COLUMNS = ("start_date", "end_date", "transaction_date")
COMPLETED = "Completed"
REFUNDED = "Refunded"
DELETE = "delete"


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def to_storage_schema(schema: StructType, without: Collection[str] = ()) -> StructType:
    """Return the schema with date columns typed as `DateType` and the columns in `without` dropped."""
    fields = (field for field in schema if field.name not in without)
    return _table(
        **{
            field.name: DateType() if field.name in DATE_COLUMNS else field.dataType
            for field in fields
        }
    )


CUSTOMERS = _table(customer_id=STRING, customer_segment=STRING, loyalty_member=BOOLEAN)

CAMPAIGNS = _table(
    campaign_id=STRING,
    campaign_name=STRING,
    channel=STRING,
    start_date=STRING,
    end_date=STRING,
    budget=DOUBLE,
    target_segment=STRING,
    conversion_target=DOUBLE,
    roas_target=DOUBLE,
)

EVENTS = _table(
    customer_id=STRING,
    campaign_id=STRING,
    sent=BOOLEAN,
    opened=BOOLEAN,
    clicked=BOOLEAN,
    converted=BOOLEAN,
)

TRANSACTIONS = _table(
    transaction_id=STRING,
    customer_id=STRING,
    campaign_id=STRING,
    transaction_date=STRING,
    gross_amount=DOUBLE,
    discount_amount=DOUBLE,
    status=STRING,
    net_amount=DOUBLE,
)

CHECKOUTS = _table(
    checkout_id=LONG,
    customer_id=STRING,
    campaign_id=STRING,
    converted=BOOLEAN,
    gross_amount=DOUBLE,
    lag_days=IntegerType(),
    status=STRING,
)

TOUCHES = _table(
    touch_id=LONG,
    customer_id=STRING,
    campaign_id=STRING,
    stage=STRING,
    occurred_at=TIMESTAMP_NTZ,
    received_at=TIMESTAMP_NTZ,
)

CUSTOMER_UPDATES = _table(
    update_id=LONG,
    customer_id=STRING,
    change_type=STRING,
    customer_segment=STRING,
    loyalty_member=BOOLEAN,
    changed_at=TIMESTAMP_NTZ,
    received_at=TIMESTAMP_NTZ,
)

CORRECTIONS = _table(
    correction_id=LONG,
    **{field.name: field.dataType for field in TRANSACTIONS},
    change_type=STRING,
    clerk_note=STRING,
    changed_at=TIMESTAMP_NTZ,
    received_at=TIMESTAMP_NTZ,
)

FEED_LINES = _table(
    line_id=LONG, feed=STRING, raw_line=STRING, received_at=TIMESTAMP_NTZ
)

RAW_FILES = _table(
    file_path=STRING,
    dataset=STRING,
    delivered_at=TIMESTAMP_NTZ,
    file_bytes=BinaryType(),
)

HOLDOUTS = _table(customer_id=STRING, campaign_id=STRING)

PARTNER_FILES = _table(
    file_path=STRING,
    dataset=STRING,
    delivery_id=LONG,
    date_format=STRING,
    delivered_at=TIMESTAMP_NTZ,
    file_bytes=BinaryType(),
)

TABLES = {
    "customers": CUSTOMERS,
    "campaigns": CAMPAIGNS,
    "campaign_events": EVENTS,
    "campaign_transactions": TRANSACTIONS,
    "checkouts": CHECKOUTS,
    "touch_log": TOUCHES,
    "customer_updates": CUSTOMER_UPDATES,
    "transaction_corrections": CORRECTIONS,
    "feed_lines": FEED_LINES,
    "raw_files": RAW_FILES,
    "campaign_holdouts": HOLDOUTS,
    "partner_files": PARTNER_FILES,
}
