"""Visits rebuilt from page views, by the gaps in a visitor's activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def visits_by_gap(sessions: DataFrame, pageviews: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: a visitor's views, of whatever sessions, with no more than the gap between two of them.

    Views that fall into one slot of the gap's length always belong together, so they are folded to a row for each
    session and slot before any are put in order. A crawler's views thus become a few rows. ``matches`` tells
    visits that hold exactly the views of one stored session.
    """
    gap = gap_minutes * 60_000_000
    since = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("created_at"))
    views = pageviews.select("website_session_id", "website_pageview_id", "created_at").distinct()
    slots = views.groupBy("website_session_id", F.floor(since / gap).alias("slot")).agg(
        F.min("created_at").alias("start"), F.max("created_at").alias("end"), F.count(F.lit(1)).alias("views")
    )
    whole = Window.partitionBy("website_session_id")
    slots = slots.withColumn("session_views", F.sum("views").over(whole))
    owned = slots.join(sessions.select("website_session_id", "user_id").distinct(), "website_session_id")
    in_order = Window.partitionBy("user_id").orderBy("start", "end", "website_session_id")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.timestamp_diff("MICROSECOND", before, F.col("start")) > gap, F.lit(True))
    numbered = owned.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    per_session = numbered.groupBy("user_id", "visit", "website_session_id").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("views").alias("views"), F.first("session_views").alias("session_views")
    )
    return (
        per_session.groupBy("user_id", "visit")
        .agg(
            F.min("start").alias("visit_start"),
            F.max("end").alias("visit_end"),
            F.sum("views").alias("views"),
            F.count(F.lit(1)).alias("stored_sessions"),
            F.sum("session_views").alias("session_views"),
        )
        .select("user_id", "visit_start", "visit_end", "views", "stored_sessions", ((F.col("stored_sessions") == 1) & (F.col("views") == F.col("session_views"))).alias("matches"))
    )
