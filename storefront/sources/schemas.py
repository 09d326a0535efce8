"""Declared schemas and keys of the shop's tables."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

SESSIONS = T.StructType(
    [
        T.StructField("website_session_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("is_repeat_session", T.IntegerType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("http_referer", T.StringType()),
    ]
)

PAGEVIEWS = T.StructType(
    [
        T.StructField("website_pageview_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("website_session_id", T.LongType()),
        T.StructField("pageview_url", T.StringType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("website_session_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("primary_product_id", T.IntegerType()),
        T.StructField("items_purchased", T.IntegerType()),
        T.StructField("price_usd", MONEY),
        T.StructField("cogs_usd", MONEY),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("is_primary_item", T.IntegerType()),
        T.StructField("price_usd", MONEY),
        T.StructField("cogs_usd", MONEY),
    ]
)

REFUNDS = T.StructType(
    [
        T.StructField("order_item_refund_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("order_item_id", T.LongType()),
        T.StructField("refund_amount_usd", MONEY),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("product_name", T.StringType()),
    ]
)

# Table name -> (declared schema, key column, event-time column).
TABLES: dict[str, tuple[T.StructType, str, str]] = {
    "website_sessions": (SESSIONS, "website_session_id", "created_at"),
    "website_pageviews": (PAGEVIEWS, "website_pageview_id", "created_at"),
    "store_orders": (ORDERS, "order_id", "created_at"),
    "order_items": (ORDER_ITEMS, "order_item_id", "created_at"),
    "order_item_refunds": (REFUNDS, "order_item_refund_id", "created_at"),
    "products": (PRODUCTS, "product_id", "created_at"),
}
