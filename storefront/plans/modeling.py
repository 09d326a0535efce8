"""Models over the shop's history: order propensity, forecasts, attribution, test intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.operators import attribution, forecast, propensity, resampling, trends
from storefront.operators.facts import order_totals, session_facts
from storefront.plans import traffic
from storefront.sources.store import Store

PROPENSITY_SPLIT = "2014-09-01"


def conversion_propensity_model(store: Store, split: str = PROPENSITY_SPLIT) -> DataFrame:
    """Train on sessions before ``split``; score each later session's order probability."""
    features = propensity.session_features(store.sessions, store.pageviews, store.orders)
    model = propensity.fit(features, split)
    return propensity.score(model, features, split)


def monthly_revenue_forecast(store: Store, horizon: int = 6) -> DataFrame:
    """Sessions, orders and revenue of the first month not yet complete and those after it.

    Trend and season come from all complete months.
    """
    series = trends.period_report(
        session_facts(store.sessions, store.orders),
        "month",
        {"sessions": trends.sessions_in(), "orders": trends.orders_in(), "revenue": trends.revenue_in()},
    )
    first = store.sessions.agg(forecast.first_open_month("created_at").alias("first")).scalar()
    return forecast.seasonal_forecast(series, ["sessions", "orders", "revenue"], horizon, first)


def channel_removal_attribution(store: Store) -> DataFrame:
    facts = session_facts(store.sessions, store.orders, extra=("user_id",))
    return attribution.removal_attribution(facts)


def billing_lift_interval(
    store: Store, replicates: int = 400, confidence: float = 0.95, seed: int = 17
) -> DataFrame:
    """Bootstrap interval of the billing test's revenue-per-billing-session lift.

    Units are sessions; a session's value for a version is its order revenue times its
    views of that version, the crediting of the revenue-per-session report.
    """
    per_session = traffic.billing_views(store).join(
        order_totals(store.orders).select("website_session_id", "revenue"),
        "website_session_id",
        "left",
    )
    units = per_session.select(
        F.col("website_session_id").alias("unit"),
        F.col("billing_version").alias("arm"),
        (F.coalesce(F.col("revenue"), F.lit(0)).cast("double") * F.col("views")).alias("value"),
    )
    return resampling.bootstrap_mean_difference(units, "/billing", "/billing-2", replicates, confidence, seed)

