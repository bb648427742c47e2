"""Fixed schemas of every table the pipeline reads or writes.

Every reader passes one of these schemas instead of inferring one, and every
writer casts to them, so types never drift between layers (sums widen
decimals, literals default to INT).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The five order event types; matching is exact (case and blanks matter).
EVENT_TYPES = (
    "order_created",
    "order_item_added",
    "payment_completed",
    "order_shipped",
    "order_delivered",
)

# The event type that adds a product line to an order.
ITEM_EVENT = "order_item_added"

PRICE_TYPE = DecimalType(10, 2)
LINE_AMOUNT_TYPE = DecimalType(12, 2)
DELTA_AMOUNT_TYPE = DecimalType(22, 2)
TOTAL_AMOUNT_TYPE = DecimalType(38, 2)

EVENT_FIELDS = (
    "event_id",
    "event_type",
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "event_timestamp",
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One event as it travels in a message payload; every field may be NULL
# once decoded, so the quality rules are the only gate.
EVENT_SCHEMA = _struct(
    ("event_id", StringType()),
    ("event_type", StringType()),
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("product_id", StringType()),
    ("quantity", IntegerType()),
    ("unit_price", PRICE_TYPE),
    ("event_timestamp", StringType()),
)

# Bronze and Quarantine: decoded events plus the micro-batch that landed them.
BRONZE_SCHEMA = StructType(EVENT_SCHEMA.fields + [StructField("ingest_batch", LongType(), True)])

# The optional column of Bronze: the payload of a message that did not decode cleanly.
CORRUPT_PAYLOAD = "corrupt_payload"

# Silver: valid events with parsed time, line amount and processing time.
SILVER_SCHEMA = _struct(
    ("event_id", StringType()),
    ("event_type", StringType()),
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("product_id", StringType()),
    ("quantity", IntegerType()),
    ("unit_price", PRICE_TYPE),
    ("event_timestamp", TimestampType()),
    ("line_amount", LINE_AMOUNT_TYPE),
    ("processing_timestamp", TimestampType()),
    ("ingest_batch", LongType()),
)

# Gold: one delta per order per Gold micro-batch.
GOLD_SCHEMA = _struct(
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("total_items", LongType()),
    ("total_amount", DELTA_AMOUNT_TYPE),
    ("batch_id", LongType()),
)

# Gold rows together with the file that holds them, relative to the Gold folder.
GOLD_FILE_SCHEMA = StructType(GOLD_SCHEMA.fields + [StructField("source_file", StringType(), True)])

# Staging: Gold rows with the amount widened to the serving type.
STAGING_SCHEMA = _struct(
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("total_items", LongType()),
    ("total_amount", TOTAL_AMOUNT_TYPE),
    ("batch_id", LongType()),
)

# Serving table: running totals, one row per order.
SERVING_SCHEMA = _struct(
    ("order_id", StringType()),
    ("customer_id", StringType()),
    ("total_items", LongType()),
    ("total_amount", TOTAL_AMOUNT_TYPE),
)

# Ledger of Gold batch ids already merged into the serving table.
LEDGER_SCHEMA = _struct(("batch_id", LongType()))

# A topic record, as the Kafka source returns it.
TOPIC_SCHEMA = _struct(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)


def columns(schema: StructType) -> list[str]:
    """Column names of a schema, in order."""
    return [f.name for f in schema.fields]


def schema_text(schema: StructType) -> str:
    """Render a schema as 'name type' pairs with lower-case SQL type names."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
