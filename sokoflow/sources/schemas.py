"""Declared schemas of the shop's stored tables and input feeds.

Stored tables follow the shop database's column rules; feeds carry an arrival ``seq`` and an event
``ts`` on every row. All tables are read with these schemas, never inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(10, 2)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


PRODUCTS = _s(
    ("id", LongType(), False),
    ("title", StringType(), False),
    ("description", StringType(), True),
    ("type", StringType(), True),
    ("price", MONEY, False),
    ("quantity", IntegerType(), True),
    ("availability", BooleanType(), True),
    ("image_urls", ArrayType(StringType()), True),
    ("created_at", TimestampType(), True),
)

SHOP_ORDERS = _s(
    ("id", LongType(), False),
    ("order_id", StringType(), False),
    ("customer_name", StringType(), False),
    ("customer_phone", StringType(), False),
    ("customer_email", StringType(), True),
    ("delivery_address", StringType(), False),
    ("items", StringType(), False),
    ("total_amount", MONEY, False),
    ("payment_reference", StringType(), True),
    ("mpesa_receipt", StringType(), True),
    ("payment_status", StringType(), True),
    ("order_status", StringType(), True),
    ("estimated_delivery", TimestampType(), True),
    ("receipt_number", StringType(), True),
    ("created_at", TimestampType(), True),
)

NOTIFICATIONS = _s(
    ("id", LongType(), False),
    ("customer_phone", StringType(), False),
    ("order_id", StringType(), True),
    ("message", StringType(), False),
    ("type", StringType(), True),
    ("read", BooleanType(), True),
    ("created_at", TimestampType(), True),
)

ADMIN_USERS = _s(
    ("id", LongType(), False),
    ("email", StringType(), False),
    ("password_hash", StringType(), False),
    ("created_at", TimestampType(), True),
)

PRODUCT_CHANGES = _s(
    ("seq", LongType(), False),
    ("ts", TimestampType(), False),
    ("op", StringType(), False),
    ("id", LongType(), True),
    ("title", StringType(), True),
    ("description", StringType(), True),
    ("type", StringType(), True),
    ("price", StringType(), True),
    ("quantity", StringType(), True),
    ("availability", BooleanType(), True),
    ("image_urls", ArrayType(StringType()), True),
)

CHECKOUTS = _s(
    ("seq", LongType(), False),
    ("ts", TimestampType(), False),
    ("external_reference", StringType(), True),
    ("customer_name", StringType(), True),
    ("phone_number", StringType(), True),
    ("amount", StringType(), True),
    ("items", StringType(), True),
    ("delivery_address", StringType(), True),
)

GATEWAY_REPLIES = _s(
    ("seq", LongType(), False),
    ("ts", TimestampType(), False),
    ("order_id", StringType(), False),
    ("body", StringType(), True),
)

PAYMENT_POLLS = _s(
    ("seq", LongType(), False),
    ("ts", TimestampType(), False),
    ("reference", StringType(), False),
    ("body", StringType(), True),
)

PAYMENT_CALLBACKS = _s(
    ("seq", LongType(), False),
    ("ts", TimestampType(), False),
    ("body", StringType(), False),
)

ORDER_CONFIRMATIONS = _s(
    ("seq", LongType(), False),
    ("ts", TimestampType(), False),
    ("order_id", StringType(), False),
    ("estimated_delivery", TimestampType(), True),
)

API_REQUESTS = _s(
    ("seq", LongType(), False),
    ("ts", TimestampType(), False),
    ("client", StringType(), False),
    ("method", StringType(), False),
    ("path", StringType(), False),
    ("actor_id", LongType(), True),
    ("user_agent", StringType(), True),
    ("request_id", StringType(), False),
    ("duration_ms", DoubleType(), False),
)

IMAGE_UPLOADS = _s(
    ("upload_id", LongType(), False),
    ("position", IntegerType(), False),
    ("originalname", StringType(), False),
    ("mimetype", StringType(), False),
    ("size", LongType(), False),
    ("ts", TimestampType(), False),
    ("actor_id", LongType(), False),
)

GEOCODE_REPLIES = _s(
    ("seq", LongType(), False),
    ("ts", TimestampType(), False),
    ("lat", StringType(), True),
    ("lon", StringType(), True),
    ("body", StringType(), True),
)

STORED_IMAGES = _s(
    ("id", LongType(), False),
    ("filename", StringType(), False),
    ("size", LongType(), True),
)

ADMIN_LOGINS = _s(
    ("seq", LongType(), False),
    ("ts", TimestampType(), False),
    ("client", StringType(), True),
    ("email", StringType(), True),
    ("password_hash", StringType(), True),
)

TABLES: dict[str, StructType] = {
    "stored_images": STORED_IMAGES,
    "admin_logins": ADMIN_LOGINS,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "notifications": NOTIFICATIONS,
    "admin_users": ADMIN_USERS,
    "product_changes": PRODUCT_CHANGES,
    "checkouts": CHECKOUTS,
    "gateway_replies": GATEWAY_REPLIES,
    "payment_polls": PAYMENT_POLLS,
    "payment_callbacks": PAYMENT_CALLBACKS,
    "order_confirmations": ORDER_CONFIRMATIONS,
    "api_requests": API_REQUESTS,
    "image_uploads": IMAGE_UPLOADS,
    "geocode_replies": GEOCODE_REPLIES,
}

# Stored tables (as opposed to feeds), in the order the shop database creates them.
STORED_TABLES = ("products", "shop_orders", "admin_users", "notifications")

# Column length limits of the stored tables (characters).
LENGTH_LIMITS = {
    "products": {"title": 255, "type": 100},
    "shop_orders": {
        "order_id": 50,
        "customer_name": 255,
        "customer_phone": 20,
        "customer_email": 255,
        "payment_reference": 100,
        "mpesa_receipt": 50,
        "receipt_number": 50,
        "payment_status": 20,
        "order_status": 20,
    },
    "notifications": {"customer_phone": 20, "order_id": 50, "type": 50},
    "admin_users": {"email": 255, "password_hash": 255},
}
