"""Page views made into clean journeys, and carts that visitors left behind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def page_name(url: str = "pageview_url") -> Column:
    """One spelling per page: no query or fragment, outer blanks, upper case or trailing slash."""
    path = F.substring_index(F.substring_index(F.col(url), "?", 1), "#", 1)
    path = F.rtrim(F.lower(F.trim(path)), F.lit("/"))
    return F.when(path == "", "/").otherwise(path)


def clean_journeys(pageviews: DataFrame, max_views: int = 100) -> tuple[DataFrame, DataFrame]:
    """(numbered views of visitors without reloads, untouched views of crawlers).

    A session with more than ``max_views`` distinct views is a crawler. It is set aside before
    views are put in order, so no session to be ordered is long. Resent copies of a view sort next
    to it and go the way of reloads.
    """
    view_counts = pageviews.select("website_session_id", "website_pageview_id").distinct().groupBy("website_session_id").count()
    crawlers = view_counts.where(F.col("count") > max_views).select("website_session_id")
    journey = Window.partitionBy("website_session_id").orderBy("website_pageview_id")
    views = pageviews.join(crawlers, "website_session_id", "left_anti").select(
        "website_pageview_id", "website_session_id", "created_at", page_name().alias("page")
    )
    clean = (
        views.withColumn("before", F.lag("page").over(journey))
        .where("before is null or before <> page")
        .drop("before")
        .withColumn("view_number", F.row_number().over(journey))
    )
    crawled = pageviews.join(crawlers, "website_session_id", "left_semi").select(*pageviews.columns).distinct()
    return clean, crawled


def abandoned_carts(sessions: DataFrame, pageviews: DataFrame, orders: DataFrame, url: str = "/cart") -> DataFrame:
    """Sessions that viewed ``url`` and led to no order, with the page before it and their last page.

    A cart is not abandoned if any order names its session, or if its visitor orders at or after
    the first view of ``url``, in whichever session. Views are aggregated, never put in order, so
    that a crawler's session is no burden.
    """
    carts = (
        pageviews.where(F.col("pageview_url") == url)
        .groupBy("website_session_id")
        .agg(F.min(F.struct("website_pageview_id", "created_at")).alias("cart"))
    )
    last_orders = orders.groupBy("user_id").agg(F.max("created_at").alias("last_order_at"))
    left = (
        sessions.select("website_session_id", "user_id")
        .join(carts, "website_session_id")
        .join(orders.select("website_session_id"), "website_session_id", "left_anti")
        .join(last_orders, "user_id", "left")
        .where("last_order_at is null or last_order_at < cart.created_at")
        .select("website_session_id", "user_id", F.col("cart.created_at").alias("cart_at"), F.col("cart.website_pageview_id").alias("cart_id"))
    )
    views = pageviews.select("website_session_id", "website_pageview_id", "pageview_url")
    earlier = F.when(F.col("website_pageview_id") < F.col("cart_id"), F.col("website_pageview_id"))
    return (
        left.join(views, "website_session_id")
        .groupBy("website_session_id", "user_id", "cart_at")
        .agg(F.max_by("pageview_url", earlier).alias("from_url"), F.max_by("pageview_url", "website_pageview_id").alias("last_url"))
    )
