"""Navigation, landing-page history and approximate audience reports over all history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.functions import segments as seg
from storefront.operators import journeys, trends
from storefront.operators.facts import order_totals, session_facts
from storefront.operators.products import distinct_orders
from storefront.sources.store import Store


def monthly_landing_page_conversion(store: Store) -> DataFrame:
    """Per month and landing page (URL of the session's lowest view id): sessions, orders, cvr."""
    landing = journeys.first_views(store.pageviews).select("website_session_id", "landing_page")
    facts = (
        store.sessions.select("website_session_id", "created_at")
        .join(landing, "website_session_id", "inner")
        .join(order_totals(store.orders), "website_session_id", "left")
        .withColumn("n_orders", F.coalesce(F.col("n_orders"), F.lit(0).cast("bigint")))
    )
    keys = seg.period_columns("month") + [F.col("landing_page")]
    return trends.grouped(
        facts,
        keys,
        {"sessions": trends.sessions_in(), "orders": trends.orders_in()},
        {"cvr": seg.ratio(F.col("orders"), F.col("sessions"))},
    )


def page_transition_counts(store: Store, bucket_size: int = 1 << 16) -> DataFrame:
    return journeys.transition_counts(store.pageviews, bucket_size)


def approx_monthly_visitors(store: Store, rsd: float = 0.01) -> DataFrame:
    """Exact monthly sessions and HyperLogLog++ distinct visitors (relative error ``rsd``)."""
    return trends.period_report(
        store.sessions,
        "month",
        {
            "sessions": trends.sessions_in(),
            "visitors": F.approx_count_distinct("user_id", rsd),
        },
    )


def approx_order_value_quantiles(store: Store, accuracy: int = 10000) -> DataFrame:
    """Quarterly order count and approximate median and 90th-percentile order value.

    ``percentile_approx`` keeps a mergeable sketch per group, so the estimate is built map
    side; its rank error is at most ``orders / accuracy``.
    """
    q = F.percentile_approx(F.col("price_usd"), [0.5, 0.9], accuracy)
    out = (
        distinct_orders(store.orders)
        .groupBy(*seg.period_columns("quarter"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    )
    return out.select(
        "yr",
        "quarter",
        "orders",
        F.col("_q")[0].cast("double").alias("median_order_value"),
        F.col("_q")[1].cast("double").alias("p90_order_value"),
    ).orderBy("yr", "quarter")


def landing_page_bounce_rates(store: Store) -> DataFrame:
    """Per month of session start and landing page: sessions, bounced sessions, bounce rate.

    A bounce is a session with a single distinct view. Sessions without views are left
    out; views of sessions not in the sessions table are ignored.
    """
    entries = journeys.session_entries(store.pageviews)
    facts = store.sessions.select("website_session_id", "created_at").join(entries, "website_session_id", "inner")
    keys = seg.period_columns("month") + [F.col("landing_page")]
    return trends.grouped(
        facts,
        keys,
        {"sessions": trends.sessions_in(), "bounced_sessions": trends.sessions_in(F.col("bounced"))},
        {"bounce_rate": seg.ratio(F.col("bounced_sessions"), F.col("sessions"))},
    )


def repeat_session_conversion(store: Store) -> DataFrame:
    """Per month: sessions, orders, conversion and revenue per session of new and repeat sessions."""
    facts = session_facts(store.sessions, store.orders, extra=("is_repeat_session",))
    keys = seg.period_columns("month") + [F.col("is_repeat_session")]
    return trends.grouped(
        facts,
        keys,
        {"sessions": trends.sessions_in(), "orders": trends.orders_in(), "revenue": trends.revenue_in()},
        {
            "conv_rate": seg.ratio(F.col("orders"), F.col("sessions")),
            "revenue_per_session": seg.ratio(F.col("revenue"), F.col("sessions")),
        },
    )
