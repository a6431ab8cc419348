"""Declared schemas of every input and stored table.

Tables are always read with these schemas, never inferred, so a changed
upstream file fails loudly at the scan instead of silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC = T.DecimalType(18, 2)

USER_IMAGE = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("signup_date", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("device_type", T.StringType()),
    ]
)

CHANGE_SOURCE = T.StructType(
    [
        T.StructField("db", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("snapshot", T.StringType()),
    ]
)

USER_PROFILES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("device_type", T.StringType()),
    ]
)

USER_UPLOAD = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("signup_date", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("device_type", T.StringType()),
    ]
)

USER_CHANGES = T.StructType(
    [
        T.StructField("change_seq", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("source", CHANGE_SOURCE),
        T.StructField("before", USER_IMAGE),
        T.StructField("after", USER_IMAGE),
    ]
)

EVENT_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

USER_EVENTS = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("premium_amount", T.LongType()),
    ]
)

PRODUCT_ORDER = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("order_time", T.TimestampType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("price", DEC),
        T.StructField("discount_percentage", T.LongType()),
        T.StructField("discount_amount", DEC),
        T.StructField("status", T.StringType()),
        T.StructField("load_seq", T.LongType()),
    ]
)

FINANCIAL_ORDER = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("order_time", T.TimestampType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("total_amount", DEC),
        T.StructField("tax_amount", DEC),
        T.StructField("discount_amount", DEC),
        T.StructField("net_amount", DEC),
        T.StructField("currency", T.StringType()),
        T.StructField("load_seq", T.LongType()),
    ]
)

QUERY_LOG = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("query_time", T.TimestampType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("privilege", T.StringType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("result_rows", T.LongType()),
        T.StructField("read_rows", T.LongType()),
    ]
)

CURRENCY_RATES = T.StructType(
    [
        T.StructField("rate_seq", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("rate_to_irr", DEC),
    ]
)

# Product names in the order the four product tables are declared.
PRODUCTS = ("third", "body", "medical", "fire")

TABLES: dict[str, T.StructType] = {
    "user_profiles": USER_PROFILES,
    "user_upload": USER_UPLOAD,
    "user_changes": USER_CHANGES,
    "event_messages": EVENT_MESSAGES,
    "user_events": USER_EVENTS,
    "third_order": PRODUCT_ORDER,
    "body_order": PRODUCT_ORDER,
    "medical_order": PRODUCT_ORDER,
    "fire_order": PRODUCT_ORDER,
    "financial_order": FINANCIAL_ORDER,
    "query_log": QUERY_LOG,
    "currency_rates": CURRENCY_RATES,
}

# Decoded event as the event topic carries it (no event_type).
DECODED_EVENT_COLUMNS = (
    "kafka_partition",
    "msg_offset",
    "event_time",
    "user_id",
    "session_id",
    "channel",
    "premium_amount",
)

EVENT_FIELDS = ("event_time", "user_id", "session_id", "channel", "premium_amount")

ENRICHED_EVENT_COLUMNS = DECODED_EVENT_COLUMNS + ("city", "signup_date")

DIMENSION_COLUMNS = ("user_id", "signup_date", "city", "device_type")

# The wide purchase table before and after its two derived columns.
PURCHASE_BASE_COLUMNS = (
    "event_time",
    "user_id",
    "session_id",
    "event_type",
    "channel",
    "premium_amount",
    "order_id",
    "order_time",
    "product_type",
    "company_name",
    "product_price",
    "product_discount_percentage",
    "product_discount_amount",
    "product_status",
    "payment_method",
    "payment_status",
    "total_amount",
    "tax_amount",
    "discount_amount",
    "net_amount",
    "currency",
    "created_at",
    "source_table",
)
PURCHASE_COLUMNS = PURCHASE_BASE_COLUMNS + ("revenue_per_unit", "is_high_value")

_PURCHASE_TYPES = {f.name: f.dataType for f in [*USER_EVENTS.fields, *PRODUCT_ORDER.fields, *FINANCIAL_ORDER.fields]} | {
    "product_price": DEC,
    "product_discount_percentage": T.LongType(),
    "product_discount_amount": DEC,
    "created_at": T.TimestampType(),
    "revenue_per_unit": DEC,
    "is_high_value": T.IntegerType(),
}
PURCHASES = T.StructType([T.StructField(c, _PURCHASE_TYPES.get(c, T.StringType())) for c in PURCHASE_COLUMNS])

# Key of one purchase row: one purchase event matched to one order of one product.
PURCHASE_KEY = ("user_id", "session_id", "order_id", "product_type", "event_time")
