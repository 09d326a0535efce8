"""Which paid session, if any, an order goes back to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.operators.products import distinct_orders


def last_paid_touch(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order with its buyer's latest paid session at or before it, of any age; NULLs if there is none.

    Sessions and orders of one visitor and day are put in time order together, and each order takes the
    last session before it. Orders without one that day take the last one of an earlier day, from
    a table with one row per visitor and day. So nothing is compared in pairs, and a visitor with very many
    sessions is dealt out by day.
    """
    paid = sessions.where("utm_source is not null").select(
        "user_id",
        F.col("created_at").alias("at"),
        F.struct(F.col("created_at").alias("paid_at"), F.col("website_session_id").alias("paid_session_id"), "utm_source", "utm_campaign").alias("touch"),
    )
    bought = distinct_orders(orders.select("order_id", "user_id", "created_at", "price_usd")).withColumnRenamed("created_at", "at")
    day = F.to_date("at").alias("day")
    events = paid.select("*", day).unionByName(bought.select("*", day), allowMissingColumns=True)
    # at the same instant sessions come first, the largest id last
    in_order = Window.partitionBy("user_id", "day").orderBy("at", F.col("order_id").isNotNull(), "touch")
    same_day = events.withColumn("own", F.last("touch", ignorenulls=True).over(in_order)).where("order_id is not null").drop("touch")

    days = events.groupBy("user_id", "day").agg(F.max("touch").alias("touch"))
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("user_id", "day", F.last("touch", ignorenulls=True).over(earlier).alias("before"))
    found = same_day.join(before, ["user_id", "day"]).withColumn("touch", F.coalesce("own", "before"))
    return found.select("order_id", F.col("at").alias("order_at"), "price_usd", "touch.paid_session_id", "touch.paid_at", "touch.utm_source", "touch.utm_campaign")
