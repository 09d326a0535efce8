"""How long visitors take to place their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def time_to_first_order(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Per number of days since the first visit: visitors still at risk, first orders, and the share that has ordered.

    Visitors without an order are undecided: they are watched until the last session or order of all and
    leave the count then, instead of passing for people who never buy (a Kaplan-Meier estimate).
    Orders from before a visitor's first session are ignored.
    """
    starts = sessions.groupBy("user_id").agg(F.min("created_at").alias("start"))
    first = (
        orders.select("user_id", "created_at").distinct().join(starts, "user_id").where("created_at >= start").groupBy("user_id").agg(F.min("created_at").alias("first_order"))
    )
    watched = sessions.agg(F.max("created_at").alias("at")).unionByName(orders.agg(F.max("created_at").alias("at"))).agg(F.max("at")).scalar()
    days = F.timestamp_diff("DAY", F.col("start"), F.coalesce("first_order", watched)).cast("int").alias("days")
    counts = (
        starts.join(first, "user_id", "left").groupBy(days).agg(F.count("first_order").alias("first_orders"), F.count_if(F.col("first_order").isNull()).alias("undecided"))
    )
    # one row a day from here on
    later = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counts.withColumn("at_risk", F.sum(F.col("first_orders") + F.col("undecided")).over(later))
    share = 1 - F.product(1 - F.col("first_orders") / F.col("at_risk")).over(so_far)
    return at_risk.select("days", "at_risk", "first_orders", "undecided", share.alias("ordered_share"))
