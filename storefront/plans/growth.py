"""Growth, channel mix and product analyses over the shop's whole history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.functions import segments as seg
from storefront.operators import journeys, products, trends
from storefront.operators.facts import order_totals, session_facts
from storefront.sources.store import Store

# Product ids and the names the margin report gives their columns.
PRODUCT_NAMES = {1: "fuzzy", 2: "bear", 3: "panda", 4: "minibear"}
FOURTH_PRODUCT_LAUNCH = "2014-12-05"
LISTING_URL = "/products"

# Growth-report channels: name used in the order columns -> predicate name.
_ORDER_COLUMNS = {
    "gsearch_nonbrand": "gsearch_nonbrand_orders",
    "bsearch_nonbrand": "bsearch_nonbrand_orders",
    "brand": "brand_orders",
    "organic": "organic_search_orders",
    "direct_type_in": "direct_type_in_orders",
}


def _facts(store: Store) -> DataFrame:
    return session_facts(store.sessions, store.orders)


def quarterly_volume(store: Store) -> DataFrame:
    return trends.period_report(
        _facts(store), "quarter", {"sessions": trends.sessions_in(), "orders": trends.orders_in()}
    )


def _efficiency(store: Store, grain: str, columns: list[str]) -> DataFrame:
    measures = {
        "sessions": trends.sessions_in(),
        "orders": trends.orders_in(),
        "revenue": trends.revenue_in(),
    }
    derived = {
        "conv_rate": seg.ratio(F.col("orders"), F.col("sessions")),
        "sessions_to_order_conv_rate": seg.ratio(F.col("orders"), F.col("sessions")),
        "revenue_per_order": seg.ratio(F.col("revenue"), F.col("orders")),
        "revenue_per_session": seg.ratio(F.col("revenue"), F.col("sessions")),
    }
    return trends.period_report(_facts(store), grain, measures, derived, columns=columns)


def quarterly_efficiency(store: Store) -> DataFrame:
    return _efficiency(
        store, "quarter", ["sessions_to_order_conv_rate", "revenue_per_order", "revenue_per_session"]
    )


def monthly_efficiency(store: Store) -> DataFrame:
    return _efficiency(
        store,
        "month",
        ["sessions", "orders", "revenue", "conv_rate", "revenue_per_order", "revenue_per_session"],
    )


def quarterly_channel_orders(store: Store) -> DataFrame:
    channels = seg.marketing_channels()
    measures = {col: trends.orders_in(channels[name]) for name, col in _ORDER_COLUMNS.items()}
    return trends.period_report(_facts(store), "quarter", measures)


def quarterly_channel_conversion(store: Store) -> DataFrame:
    return trends.channel_rates(seg.marketing_channels(), "{}_cvr", "quarter", _facts(store))


def monthly_channel_conversion(store: Store) -> DataFrame:
    return trends.channel_rates(seg.marketing_channels(), "{}_cvr", "month", _facts(store))


def channel_device_conversion(store: Store) -> DataFrame:
    """Sessions, orders, revenue and rates per (source, campaign, device), all time."""
    return trends.grouped(
        _facts(store),
        ["utm_source", "utm_campaign", "device_type"],
        {"sessions": trends.sessions_in(), "orders": trends.orders_in(), "revenue": trends.revenue_in()},
        {
            "conv_rate": seg.ratio(F.col("orders"), F.col("sessions")),
            "revenue_per_session": seg.ratio(F.col("revenue"), F.col("sessions")),
        },
        order=False,
    )


def revenue_by_all_cuts(store: Store) -> DataFrame:
    """Sessions, orders and revenue for every combination of source, campaign and device, with all subtotals.

    ``cut_by`` names the columns that a row is about, joined by commas; the others are NULL there. An
    empty one marks the grand total. All cuts come from one pass: rows are folded to the full
    combinations first and only those are expanded.
    """
    keys = ["utm_source", "utm_campaign", "device_type"]
    totals = [F.sum(c).alias(c) for c in ("sessions", "orders", "revenue")]
    folded = trends.grouped(_facts(store), keys, {"sessions": trends.sessions_in(), "orders": trends.orders_in(), "revenue": trends.revenue_in()}, {}, order=False)
    cut_by = F.concat_ws(",", *(F.when(F.grouping(k) == 0, F.lit(k)) for k in keys))
    return folded.cube(*keys).agg(cut_by.alias("cut_by"), *totals).select("cut_by", *keys, "sessions", "orders", F.col("revenue").cast("decimal(22,2)"))


def products_sold(store: Store) -> DataFrame:
    return store.items.select("product_id").distinct()


def product_catalog(store: Store) -> DataFrame:
    return store.products.select("*")


def monthly_product_margin(store: Store, names: Mapping[int, str] = PRODUCT_NAMES) -> DataFrame:
    return products.product_sales(store.items, "month", names)


def monthly_primary_product_sales(store: Store) -> DataFrame:
    return products.primary_product_sales(store.orders, "month")


def product_page_views(store: Store, url: str = LISTING_URL) -> DataFrame:
    return journeys.page_views(store.pageviews, url)


def product_page_clickthrough(store: Store, url: str = LISTING_URL) -> DataFrame:
    counts = journeys.clickthrough(
        store.pageviews, order_totals(store.orders), url, seg.period_columns("month")
    )
    return counts.select(
        "yr",
        "months",
        "sessions_to_product",
        "clicked_to_next_page",
        seg.ratio(F.col("clicked_to_next_page"), F.col("sessions_to_product")).alias("click_through_rate"),
        "orders",
        seg.ratio(F.col("orders"), F.col("sessions_to_product")).alias("product_to_order_rate"),
    ).orderBy("yr", "months")


def orders_since_launch(store: Store, after: str = FOURTH_PRODUCT_LAUNCH) -> DataFrame:
    return products.distinct_orders(store.orders.where(F.col("created_at") > seg.at(after))).select(
        "order_id", "primary_product_id", F.col("created_at").alias("order_at")
    )


def cross_sell_matrix(
    store: Store, after: str = FOURTH_PRODUCT_LAUNCH, product_ids: Sequence[int] = (1, 2, 3, 4)
) -> DataFrame:
    recent = store.orders.where(F.col("created_at") > seg.at(after))
    return products.cross_sell(recent, store.items, list(product_ids))
