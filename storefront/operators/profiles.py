"""One profile per visitor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.operators.refunds import settle


def visitor_profiles(sessions: DataFrame, orders: DataFrame, items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Origin, visits, orders, spend net of refunds, and last activity of everyone who visited or ordered.

    Sessions, orders and products are each folded to one row per visitor before they meet, by partial
    aggregates, so a visitor with very many rows costs no more than others.
    """
    visits = sessions.distinct().groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.min(F.struct("created_at", "website_session_id", "utm_source", "utm_campaign")).alias("first"),
        F.max("created_at").alias("last_seen_at"),
    )
    owners = orders.select("order_id", "user_id", "created_at").distinct()
    net, _ = settle(refunds, items, orders)
    spent = owners.join(net.select("order_id", "gross_usd", "net_usd"), "order_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
        F.sum("gross_usd").alias("gross_usd"),
        F.sum("net_usd").alias("net_usd"),
    )
    bought = items.select("order_id", "product_id").distinct().join(owners, "order_id").select("user_id", "product_id").distinct()
    products = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("products"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    usd = lambda c, kind: F.coalesce(c, F.lit(0)).cast(kind).alias(c)
    return visits.join(spent, "user_id", "full").join(products, "user_id", "left").select(
        "user_id",
        count("sessions"),
        F.col("first.created_at").alias("first_seen_at"),
        F.col("first.utm_source").alias("first_source"),
        F.col("first.utm_campaign").alias("first_campaign"),
        "last_seen_at",
        count("orders"),
        "first_order_at",
        "last_order_at",
        count("products"),
        usd("gross_usd", "decimal(22,2)"),
        usd("net_usd", "decimal(33,2)"),
    )
