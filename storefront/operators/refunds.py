"""Refunds set against the order lines that they pay back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.functions.segments import period_columns, ratio
from storefront.operators.products import distinct_lines, distinct_orders


def settle(refunds: DataFrame, items: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(orders with their revenue net of refunds, refunds that cannot be right).

    A refund must be above 0 and name a line whose order exists. If what a line got back exceeds
    its price, all its refunds are rejected, since nothing tells which of them is the wrong one.
    Rejected refunds keep their columns; every distinct refund is either in an order or rejected.
    """
    orders = distinct_orders(orders.select("order_id", "created_at", "price_usd"))
    refunds = refunds.distinct()
    lines = distinct_lines(items.select("order_item_id", "order_id", "price_usd")).join(orders, "order_id", "left_semi")
    paid_back = refunds.where("refund_amount_usd > 0").groupBy("order_item_id").agg(F.sum("refund_amount_usd").alias("paid_back"))
    settled = lines.join(paid_back, "order_item_id").where("paid_back <= price_usd")

    per_order = settled.groupBy("order_id").agg(F.sum("paid_back").alias("paid_back"))
    refunded = F.coalesce("paid_back", F.lit(0)).cast("decimal(22,2)")
    net = orders.join(per_order, "order_id", "left").select(
        "order_id",
        F.col("created_at").alias("order_at"),
        F.col("price_usd").alias("gross_usd"),
        refunded.alias("refunded_usd"),
        (F.col("price_usd") - refunded).alias("net_usd"),
    )
    accepted = settled.select("order_item_id", F.lit(True).alias("accepted"))
    rejected = refunds.join(accepted, "order_item_id", "left").where("not coalesce(accepted and refund_amount_usd > 0, false)")
    return net, rejected.select(*refunds.columns)


def product_refund_rates(items: DataFrame, refunds: DataFrame, grain: str) -> DataFrame:
    """Per period of the sale and product: lines sold, the share refunded, revenue and money paid back.

    A refund counts in the period of its sale, in full. Refunds of unknown lines are left out.
    """
    lines = distinct_lines(items.select("order_item_id", "created_at", "product_id", "price_usd"))
    paid_back = refunds.distinct().groupBy("order_item_id").agg(F.sum("refund_amount_usd").alias("paid_back"), F.lit(1).alias("refunded"))
    keys = period_columns(grain) + [F.col("product_id")]
    sold = lines.join(paid_back, "order_item_id", "left").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("items_sold"),
        F.count("refunded").alias("items_refunded"),
        F.sum("price_usd").alias("revenue"),
        F.sum("paid_back").cast("decimal(22,2)").alias("refunded_usd"),
    )
    names = sold.columns[: len(keys)]
    rate = ratio(F.col("items_refunded"), F.col("items_sold")).alias("refund_rate")
    return sold.select(*names, "items_sold", "items_refunded", rate, "revenue", "refunded_usd").orderBy(*names)
