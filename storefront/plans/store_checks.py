"""Store-level jobs: table inventory, key checks and the written session-facts table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.operators import quality
from storefront.operators.facts import session_facts
from storefront.sources.store import Store


def table_inventory(store: Store) -> DataFrame:
    return quality.table_inventory(store.tables())


def key_violations(store: Store) -> DataFrame:
    """The nine key and reference checks the reports rely on; 0 means clean."""
    return quality.labelled(
        {
            "duplicate_session_id": quality.duplicate_keys(store.sessions, "website_session_id"),
            "duplicate_pageview_id": quality.duplicate_keys(store.pageviews, "website_pageview_id"),
            "duplicate_order_id": quality.duplicate_keys(store.orders, "order_id"),
            "duplicate_order_item_id": quality.duplicate_keys(store.items, "order_item_id"),
            "pageview_without_session": quality.dangling(
                store.pageviews, "website_pageview_id", "website_session_id", store.sessions, "website_session_id"
            ),
            "order_without_session": quality.dangling(
                store.orders, "order_id", "website_session_id", store.sessions, "website_session_id"
            ),
            "item_without_order": quality.dangling(store.items, "order_item_id", "order_id", store.orders, "order_id"),
            "item_unknown_product": quality.dangling(
                store.items, "order_item_id", "product_id", store.products, "product_id"
            ),
            "order_unknown_product": quality.dangling(
                store.orders, "order_id", "primary_product_id", store.products, "product_id"
            ),
        }
    )


def write_session_facts(store: Store, path: str) -> DataFrame:
    """Write one row per session with its order count and revenue to ``path``; read it back.

    The table is the shared base of the trend reports; writing it once lets many reports
    reuse it without recomputing the session-order join.
    """
    facts = session_facts(store.sessions, store.orders).select(
        "website_session_id",
        "created_at",
        "utm_source",
        "utm_campaign",
        "http_referer",
        "device_type",
        "n_orders",
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
    )
    facts.write.mode("overwrite").parquet(path)
    return store.sessions.sparkSession.read.parquet(path)
