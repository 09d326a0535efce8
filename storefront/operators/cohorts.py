"""Visitors followed from the month and source of their first session."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.functions.segments import ratio
from storefront.operators.products import distinct_orders

COHORT = ("cohort_yr", "cohort_months", "utm_source")


def acquisition_value(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per cohort and month since: returning visitors, orders, revenue, and revenue so far per visitor won.

    Orders count for their visitor in the month they were placed; those of visitors without a
    session, or from before the cohort's month, are left out. Sessions and orders are folded to
    one row per visitor and month before they meet.
    """
    month = F.year("created_at") * 12 + F.month("created_at")
    first = sessions.groupBy("user_id").agg(F.min(F.struct("created_at", "website_session_id", "utm_source")).alias("first"))
    won = first.select(
        "user_id",
        F.year("first.created_at").alias("cohort_yr"),
        F.month("first.created_at").alias("cohort_months"),
        F.col("first.utm_source").alias("utm_source"),
    )
    visits = sessions.select("user_id", month.alias("month")).distinct().withColumn("active", F.lit(1))
    bought = (
        distinct_orders(orders.select("order_id", "user_id", "created_at", "price_usd"))
        .groupBy("user_id", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("price_usd").alias("revenue"))
    )
    since = F.col("month") - F.col("cohort_yr") * 12 - F.col("cohort_months")
    per_month = (
        visits.unionByName(bought, allowMissingColumns=True)
        .join(won, "user_id")
        .withColumn("months_since", since)
        .where("months_since >= 0")
        .groupBy(*COHORT, "months_since")
        .agg(
            F.count("active").alias("active_visitors"),
            F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
            F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        )
    )
    so_far = Window.partitionBy(*COHORT).orderBy("months_since")
    # everyone is active in the month that won them, the first of each cohort
    visitors = F.first("active_visitors").over(so_far)
    return per_month.select(
        *COHORT,
        "months_since",
        visitors.alias("visitors"),
        "active_visitors",
        "orders",
        "revenue",
        ratio(F.sum("revenue").over(so_far), visitors).alias("revenue_per_visitor"),
    )
