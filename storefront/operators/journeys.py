"""Per-session page journeys: landing pages, later views, page-to-page transitions.

"First" and "later" follow the page-view id, which rises within a session. Views are
reduced to one row per session with ordinary aggregates before anything joins them, so a
session with millions of views (a crawler) is folded on the map side and never lands in
a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_views(pageviews: DataFrame, min_id: Column | None = None) -> DataFrame:
    """Per session, its lowest view id (optionally at or above ``min_id``) and that view's URL.

    Columns: ``website_session_id, min_pv_id, landing_page``.
    """
    views = pageviews if min_id is None else pageviews.where(F.col("website_pageview_id") >= min_id)
    return views.groupBy("website_session_id").agg(
        F.min("website_pageview_id").alias("min_pv_id"),
        F.min_by("pageview_url", "website_pageview_id").alias("landing_page"),
    )


def session_entries(pageviews: DataFrame) -> DataFrame:
    """Per session: landing page and whether it bounced (left after one distinct view).

    Resent copies share their view id, so one distinct view means lowest id = highest id.
    Columns: ``website_session_id, landing_page, bounced``.
    """
    return pageviews.groupBy("website_session_id").agg(
        F.min_by("pageview_url", "website_pageview_id").alias("landing_page"),
        (F.min("website_pageview_id") == F.max("website_pageview_id")).alias("bounced"),
    )


def last_view_ids(pageviews: DataFrame) -> DataFrame:
    """Per session, its highest view id: ``website_session_id, max_pv_id``."""
    return pageviews.groupBy("website_session_id").agg(F.max("website_pageview_id").alias("max_pv_id"))


def sessions_viewing(pageviews: DataFrame, url: str) -> DataFrame:
    """Distinct sessions with at least one view of exactly ``url``."""
    return pageviews.where(F.col("pageview_url") == url).select("website_session_id").distinct()


def page_views(pageviews: DataFrame, url: str) -> DataFrame:
    """Every distinct view of exactly ``url``; resent copies collapse, reloads stay."""
    return (
        pageviews.where(F.col("pageview_url") == url)
        .select(
            "website_session_id",
            "website_pageview_id",
            F.col("created_at").alias("product_seen_at"),
        )
        .dropDuplicates(["website_pageview_id"])
    )


def transitions(pageviews: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Each distinct view paired with the next distinct view of its session.

    Columns: ``website_session_id, from_url, to_url``. Views are windowed per session and
    id bucket (``id div bucket_size``), so no window group exceeds ``bucket_size`` distinct
    views however long the session. The same window pass marks the first and last view of
    each bucket; ordered by id within the session, each bucket's last view is followed by
    the next bucket's first, which recovers the pairs that cross a bucket boundary from at
    most two rows per bucket. Resent copies are folded first by a partial aggregate, so
    even a view resent millions of times adds one row to its window group.
    """
    views = (
        pageviews.select("website_session_id", "website_pageview_id", "pageview_url")
        .distinct()
        .withColumn("bucket", F.floor(F.col("website_pageview_id") / F.lit(bucket_size)))
    )
    w = Window.partitionBy("website_session_id", "bucket").orderBy("website_pageview_id")
    marked = views.select(
        "website_session_id",
        "website_pageview_id",
        F.col("pageview_url").alias("from_url"),
        F.lead("pageview_url").over(w).alias("to_url"),
        F.lead("website_pageview_id").over(w).isNull().alias("last_in_bucket"),
        F.lag("website_pageview_id").over(w).isNull().alias("first_in_bucket"),
    )
    inner = marked.where(~F.col("last_in_bucket")).select("website_session_id", "from_url", "to_url")
    ends = marked.where(F.col("first_in_bucket") | F.col("last_in_bucket"))
    wb = Window.partitionBy("website_session_id").orderBy("website_pageview_id")
    across = (
        ends.select(
            "website_session_id",
            "from_url",
            "last_in_bucket",
            F.lead("from_url").over(wb).alias("to_url"),
            F.lead("website_pageview_id").over(wb).alias("next_id"),
        )
        .where(F.col("last_in_bucket") & F.col("next_id").isNotNull())
        .select("website_session_id", "from_url", "to_url")
    )
    return inner.unionByName(across)


def transition_counts(pageviews: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Per (from_url, to_url): number of transitions and of distinct sessions with one."""
    per_session = transitions(pageviews, bucket_size).groupBy("from_url", "to_url", "website_session_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_session.groupBy("from_url", "to_url").agg(
        F.sum("n").alias("transitions"),
        F.count(F.lit(1)).alias("sessions"),
    )


def clickthrough(
    pageviews: DataFrame,
    totals: DataFrame,
    url: str,
    keys: list[Column],
) -> DataFrame:
    """Sessions that saw ``url`` per period, those with any later view, and their orders.

    ``keys`` derive the period from the listing view's ``created_at``. A session with
    listing views in two periods counts in both. "Later" means any view of the session
    with a higher id than one of its listing views in that period, so it is enough to
    compare the session's highest id with its lowest listing id in the period.
    ``totals`` holds ``website_session_id, n_orders`` per session.
    """
    listing = (
        pageviews.where(F.col("pageview_url") == url)
        .groupBy("website_session_id", *keys)
        .agg(F.min("website_pageview_id").alias("first_listing_id"))
    )
    key_names = listing.columns[1 : 1 + len(keys)]
    joined = (
        listing.join(last_view_ids(pageviews), "website_session_id", "left")
        .join(totals.select("website_session_id", "n_orders"), "website_session_id", "left")
    )
    return joined.groupBy(*key_names).agg(
        F.count(F.lit(1)).alias("sessions_to_product"),
        F.count_if(F.col("max_pv_id") > F.col("first_listing_id")).alias("clicked_to_next_page"),
        F.coalesce(F.sum("n_orders"), F.lit(0).cast("bigint")).alias("orders"),
    )
