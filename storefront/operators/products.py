"""Product sales, margins and cross-selling over orders and order lines."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.functions.segments import period_columns, ratio
from storefront.operators.facts import order_totals


def distinct_lines(items: DataFrame) -> DataFrame:
    """Order lines with resent copies (same line id, identical rows) collapsed."""
    return items.dropDuplicates(["order_item_id"])


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Orders with resent copies (same order id, identical rows) collapsed."""
    return orders.dropDuplicates(["order_id"])


def margin(price: str = "price_usd", cost: str = "cogs_usd") -> Column:
    return F.col(price) - F.col(cost)


def product_sales(items: DataFrame, grain: str, products: Mapping[int, str]) -> DataFrame:
    """Per period of the line time: revenue and margin per listed product and in total.

    A listed product with no line in the period gets NULL, not 0; totals include
    unlisted products.
    """
    measures: list[Column] = []
    for pid, name in products.items():
        is_p = F.col("product_id") == pid
        measures.append(F.sum(F.when(is_p, F.col("price_usd"))).alias(f"{name}_rev"))
        measures.append(F.sum(F.when(is_p, margin())).alias(f"{name}_marg"))
    measures.append(F.sum("price_usd").alias("total_rev"))
    measures.append(F.sum(margin()).alias("total_margin"))
    keys = period_columns(grain)
    out = distinct_lines(items).groupBy(*keys).agg(*measures)
    key_names = out.columns[: len(keys)]
    return out.orderBy(*key_names)


def product_sales_long(items: DataFrame, grain: str) -> DataFrame:
    """Per period of the line time and product: revenue and margin, one row per pair sold.

    The long form of :func:`product_sales`, for catalogues too large for a column per product.
    """
    keys = period_columns(grain) + [F.col("product_id")]
    out = distinct_lines(items).groupBy(*keys).agg(
        F.sum("price_usd").alias("revenue"),
        F.sum(margin()).alias("margin"),
    )
    return out.orderBy(*out.columns[: len(keys)])


def primary_product_sales(orders: DataFrame, grain: str) -> DataFrame:
    """Per period of the order time and primary product: orders, revenue and margin."""
    keys = period_columns(grain) + [F.col("primary_product_id")]
    out = distinct_orders(orders).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("price_usd").alias("revenue"),
        F.sum(margin()).alias("margin"),
    )
    return out.orderBy(*out.columns[: len(keys)])


def cross_sell(orders: DataFrame, items: DataFrame, products: Sequence[int]) -> DataFrame:
    """Per primary product: orders, orders holding each listed add-on, and attach rates.

    Add-ons (lines with ``is_primary_item = 0``) are folded to one row of 0/1 flags per
    order before the join, so repeated add-ons count once and the join is one-to-one.
    Orders without add-ons or lines stay in the denominator.
    """
    addons = (
        items.where((F.col("is_primary_item") == 0) & F.col("product_id").isin(list(products)))
        .groupBy("order_id")
        .agg(*[F.max(F.when(F.col("product_id") == p, 1).otherwise(0)).alias(f"_has_{p}") for p in products])
    )
    per_order = distinct_orders(orders.select("order_id", "primary_product_id")).join(addons, "order_id", "left")
    agg = per_order.groupBy("primary_product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.coalesce(F.sum(f"_has_{p}"), F.lit(0)).cast("bigint").alias(f"xsell_p{p}") for p in products],
    )
    return agg.select(
        "primary_product_id",
        "orders",
        *[f"xsell_p{p}" for p in products],
        *[ratio(F.col(f"xsell_p{p}"), F.col("orders")).alias(f"p{p}_xsell_rt") for p in products],
    ).orderBy("primary_product_id")


def launch_impact(products: DataFrame, sessions: DataFrame, orders: DataFrame, items: DataFrame, days: int = 30) -> DataFrame:
    """Per product: sessions, their orders and revenue in the ``days`` before and after its launch.

    ``orders_with_product`` are orders of the later window with a line of the product. Sessions
    meet launches on the stretch of ``days`` days that they fall in, which at most three stretches
    around a launch can match, so the join is an equality join however many products there are.
    """
    span = F.make_dt_interval(F.lit(days))
    stretch = lambda time: F.floor(F.unix_date(time.cast("date")) / days)
    launched = F.col("launched_at")
    launches = products.select("product_id", F.col("created_at").alias("launched_at")).distinct()
    windows = launches.withColumn("stretch", F.explode(F.sequence(stretch(launched - span), stretch(launched + span))))
    visits = sessions.select("website_session_id", "created_at").distinct().withColumn("stretch", stretch(F.col("created_at")))
    near = visits.join(windows, "stretch").where((F.col("created_at") >= launched - span) & (F.col("created_at") < launched + span))

    lines = items.select("order_id", "product_id").distinct()
    holding = (
        orders.select("order_id", "website_session_id").distinct().join(lines, "order_id")
        .groupBy("website_session_id", "product_id").agg(F.count(F.lit(1)).alias("n_holding"))
    )
    trade = near.join(order_totals(orders), "website_session_id", "left").join(holding, ["website_session_id", "product_id"], "left")
    after = F.col("created_at") >= launched
    measures = [F.sum(F.when(after, F.col("n_holding"))).alias("orders_with_product")]
    for name, inside in (("before", ~after), ("after", after)):
        measures += [
            F.count_if(inside).alias(f"sessions_{name}"),
            F.sum(F.when(inside, F.col("n_orders"))).alias(f"orders_{name}"),
            F.sum(F.when(inside, F.col("revenue"))).alias(f"revenue_{name}"),
        ]
    counts = ["sessions_before", "sessions_after", "orders_before", "orders_after", "orders_with_product"]
    sums = trade.groupBy("product_id").agg(*measures)
    return launches.join(sums, "product_id", "left").fillna(0, counts).select(
        "product_id",
        "launched_at",
        *counts,
        *[ratio(F.col(f"orders_{w}"), F.col(f"sessions_{w}")).alias(f"conv_rate_{w}") for w in ("before", "after")],
        *[ratio(F.col(f"revenue_{w}"), F.col(f"sessions_{w}")).alias(f"revenue_per_session_{w}") for w in ("before", "after")],
    )
