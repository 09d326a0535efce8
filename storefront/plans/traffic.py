"""Traffic, landing-page test, funnel and billing-page test analyses.

Defaults describe the shop's 2012 questions: traffic before the 2012-11-27 review, the
``/lander-1`` test against ``/home`` for gsearch nonbrand traffic (2012-06-19 to
2012-07-28), and the ``/billing-2`` test against ``/billing`` (2012-09-10 to 2012-11-10).
Every function returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.functions import segments as seg
from storefront.operators import experiments, funnels, journeys, traffic, trends
from storefront.operators.facts import order_totals, session_facts
from storefront.sources.store import Store

CUTOFF = "2012-11-27"
COHORT = ("gsearch", "nonbrand")
LANDING_TEST_END = "2012-07-28"
LANDING_URLS = ("/home", "/lander-1")
FUNNEL_WINDOW = ("2012-06-19", "2012-07-28")
BILLING_URLS = ("/billing", "/billing-2")
BILLING_WINDOW = ("2012-09-10", "2012-11-10")
BILLING_RECENT = ("2012-10-27", "2012-11-27")

# Funnel steps of the landing-page test: output flag -> page.
FUNNEL_STEPS = {
    "saw_home_page": "/home",
    "saw_lander_page": "/lander-1",
    "product_madeit": "/products",
    "fuzzy_madeit": "/the-original-mr-fuzzy",
    "cart_madeit": "/cart",
    "shipping_madeit": "/shipping",
    "billing_madeit": "/billing",
    "thankyou_madeit": "/thank-you-for-your-order",
}


def _cohort(store: Store, source: str, campaign: str, before: str | None) -> DataFrame:
    return store.sessions.where(seg.paid(source, campaign) & seg.before("created_at", before))


# Traffic and channels


def traffic_sources(store: Store, before: str = CUTOFF) -> DataFrame:
    return traffic.breakdown(
        store.sessions, ["utm_source", "utm_campaign", "http_referer"], seg.before("created_at", before)
    )


def channel_combinations(store: Store, before: str | None = CUTOFF) -> DataFrame:
    return traffic.combinations(
        store.sessions, ["utm_source", "utm_campaign", "http_referer"], seg.before("created_at", before)
    )


def monthly_conversion_trend(store: Store, source: str = "gsearch", before: str = CUTOFF) -> DataFrame:
    facts = session_facts(store.sessions, store.orders).where(
        seg.source_is(source) & seg.before("created_at", before)
    )
    return trends.period_report(
        facts,
        "month",
        {"sessions": trends.sessions_in(), "orders": trends.orders_in()},
        {"conv_rate": seg.ratio(F.col("orders"), F.col("sessions"))},
    )


def monthly_campaign_split(
    store: Store,
    source: str = "gsearch",
    campaigns: Sequence[str] = ("nonbrand", "brand"),
    before: str = CUTOFF,
) -> DataFrame:
    facts = session_facts(store.sessions, store.orders).where(
        seg.source_is(source) & seg.before("created_at", before)
    )
    channels = {c: seg.campaign_is(c) for c in campaigns}
    measures = {}
    for c, pred in channels.items():
        measures[f"{c}_sessions"] = trends.sessions_in(pred)
        measures[f"{c}_orders"] = trends.orders_in(pred)
    return trends.period_report(facts, "month", measures)


def monthly_device_split(
    store: Store,
    source: str = "gsearch",
    campaign: str = "nonbrand",
    devices: Sequence[str] = ("desktop", "mobile"),
    before: str = CUTOFF,
) -> DataFrame:
    facts = session_facts(store.sessions, store.orders).where(
        seg.paid(source, campaign) & seg.before("created_at", before)
    )
    measures = {}
    for d in devices:
        pred = F.col("device_type") == d
        measures[f"{d}_sessions"] = trends.sessions_in(pred)
        measures[f"{d}_orders"] = trends.orders_in(pred)
    return trends.period_report(facts, "month", measures)


def monthly_channel_sessions(store: Store, before: str = CUTOFF) -> DataFrame:
    sessions = store.sessions.where(seg.before("created_at", before))
    measures = {f"{c}_sessions": trends.sessions_in(p) for c, p in seg.traffic_channels().items()}
    return trends.period_report(sessions, "month", measures)


# Landing-page test


def experiment_first_pageview(store: Store, url: str = "/lander-1") -> DataFrame:
    return experiments.first_exposure(store.pageviews, url)


def session_first_pageviews(
    store: Store,
    source: str = COHORT[0],
    campaign: str = COHORT[1],
    before: str = LANDING_TEST_END,
    from_id: int | None = None,
) -> DataFrame:
    """Cohort sessions with their lowest view id at or above the test's first view id."""
    return _landing(store, source, campaign, before, from_id).select("website_session_id", "min_pv_id")


def _landing(
    store: Store, source: str, campaign: str, before: str, from_id: int | None, extra: Sequence[str] = ()
) -> DataFrame:
    floor = (
        experiment_first_pageview(store).scalar()
        if from_id is None
        else F.lit(from_id).cast("bigint")
    )
    cohort = _cohort(store, source, campaign, before).select("website_session_id", *extra)
    return cohort.join(journeys.first_views(store.pageviews, floor), "website_session_id", "inner")


def session_landing_pages(
    store: Store,
    urls: Sequence[str] = LANDING_URLS,
    source: str = COHORT[0],
    campaign: str = COHORT[1],
    before: str = LANDING_TEST_END,
    from_id: int | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Test sessions with their landing page, plus any ``extra`` session columns."""
    return (
        _landing(store, source, campaign, before, from_id, extra)
        .where(F.col("landing_page").isin(list(urls)))
        .select("website_session_id", "landing_page", *extra)
    )


def landing_session_orders(store: Store, **landing) -> DataFrame:
    """One row per landing-test session and distinct order; non-buyers get a NULL order."""
    orders = store.orders.select("website_session_id", "order_id").distinct()
    return session_landing_pages(store, **landing).join(orders, "website_session_id", "left").select(
        "website_session_id", "landing_page", "order_id"
    )


def landing_page_conversion(store: Store, **landing) -> DataFrame:
    per_session = session_landing_pages(store, **landing).join(
        order_totals(store.orders).select("website_session_id", "n_orders"), "website_session_id", "left"
    )
    return per_session.groupBy("landing_page").agg(
        F.count(F.lit(1)).alias("count_of_sessions"),
        F.coalesce(F.sum("n_orders"), F.lit(0)).cast("bigint").alias("count_of_orders"),
    ).select(
        "landing_page",
        "count_of_sessions",
        "count_of_orders",
        seg.ratio(F.col("count_of_orders"), F.col("count_of_sessions")).alias("cvr"),
    )


def device_landing_conversion(store: Store, **landing) -> DataFrame:
    """Landing-page test conversion per device type and landing page.

    Splits the test's sessions by ``device_type`` to show whether the new page's lift
    holds on mobile as well as desktop. Sessions and orders are counted once each.
    """
    per_session = session_landing_pages(store, extra=("device_type",), **landing).join(
        order_totals(store.orders).select("website_session_id", "n_orders"), "website_session_id", "left"
    )
    return (
        per_session.groupBy("device_type", "landing_page")
        .agg(
            F.count(F.lit(1)).alias("count_of_sessions"),
            F.coalesce(F.sum("n_orders"), F.lit(0)).cast("bigint").alias("count_of_orders"),
        )
        .select(
            "device_type",
            "landing_page",
            "count_of_sessions",
            "count_of_orders",
            seg.ratio(F.col("count_of_orders"), F.col("count_of_sessions")).alias("cvr"),
        )
        .orderBy(F.col("device_type").asc_nulls_first(), "landing_page")
    )


def last_control_session(
    store: Store,
    url: str = "/home",
    source: str = COHORT[0],
    campaign: str = COHORT[1],
    before: str = CUTOFF,
) -> DataFrame:
    return experiments.last_exposure(
        _cohort(store, source, campaign, before), journeys.sessions_viewing(store.pageviews, url)
    )


def _sessions_after(store: Store, source: str, campaign: str, before: str, after_id: int | None) -> DataFrame:
    floor = (
        last_control_session(store, source=source, campaign=campaign, before=before).scalar()
        if after_id is None
        else F.lit(after_id).cast("bigint")
    )
    return _cohort(store, source, campaign, before).where(F.col("website_session_id") > floor)


def sessions_since_experiment(
    store: Store,
    source: str = COHORT[0],
    campaign: str = COHORT[1],
    before: str = CUTOFF,
    after_id: int | None = None,
) -> DataFrame:
    return _sessions_after(store, source, campaign, before, after_id).agg(F.count(F.lit(1)).alias("sessions"))


def landing_experiment_value(store: Store) -> DataFrame:
    """Conversion lift of ``/lander-1`` over ``/home`` times later cohort sessions.

    Revenue per order is measured on the orders of those later sessions.
    """
    conv = landing_page_conversion(store).agg(
        (
            experiments.arm_value("landing_page", "/lander-1", "cvr")
            - experiments.arm_value("landing_page", "/home", "cvr")
        ).alias("cvr_lift")
    )
    later = session_facts(_sessions_after(store, COHORT[0], COHORT[1], CUTOFF, None), store.orders).agg(
        F.count(F.lit(1)).alias("sessions"),
        seg.ratio(F.sum("revenue"), F.sum("n_orders")).alias("revenue_per_order"),
    )
    row = experiments.collapse(
        {
            "cvr_lift": (conv, "cvr_lift"),
            "sessions": (later, "sessions"),
            "revenue_per_order": (later, "revenue_per_order"),
        }
    )
    incremental = F.col("cvr_lift") * F.col("sessions")
    return row.select(
        "cvr_lift",
        F.col("sessions").cast("bigint").alias("sessions"),
        incremental.alias("incremental_orders"),
        (incremental * F.col("revenue_per_order")).alias("incremental_revenue"),
    )


def landing_test_significance(store: Store, control: str = "/home", variant: str = "/lander-1") -> DataFrame:
    arms = landing_page_conversion(store).agg(
        experiments.arm_value("landing_page", control, "count_of_sessions").alias("n_c"),
        experiments.arm_value("landing_page", control, "count_of_orders").alias("k_c"),
        experiments.arm_value("landing_page", variant, "count_of_sessions").alias("n_v"),
        experiments.arm_value("landing_page", variant, "count_of_orders").alias("k_v"),
    )
    test = experiments.two_proportion_test(F.col("n_c"), F.col("k_c"), F.col("n_v"), F.col("k_v"))
    return arms.select(*[c.alias(n) for n, c in test.items()]).withColumn(
        "p_value", experiments.normal_two_sided_p(F.col("z"))
    )


# Funnel


def funnel_flags(
    store: Store,
    source: str = COHORT[0],
    campaign: str = COHORT[1],
    between: tuple[str, str] = FUNNEL_WINDOW,
) -> DataFrame:
    cohort = store.sessions.where(seg.paid(source, campaign) & seg.between("created_at", *between))
    return funnels.step_flags(cohort, store.pageviews, FUNNEL_STEPS)


def _segment():
    return funnels.segment_of(
        [("saw_home_page", "saw_homepage"), ("saw_lander_page", "saw_landerpage")], "check logic"
    )
_COUNTS = {
    "to_products": "product_madeit",
    "to_fuzzy": "fuzzy_madeit",
    "to_carts": "cart_madeit",
    "to_shipping": "shipping_madeit",
    "to_bill": "billing_madeit",
    "to_thankyou": "thankyou_madeit",
}


def funnel_counts(store: Store, **cohort) -> DataFrame:
    return funnels.step_counts(funnel_flags(store, **cohort), _segment(), _COUNTS)


def funnel_click_rates(store: Store, **cohort) -> DataFrame:
    counts = funnels.step_counts(funnel_flags(store, **cohort), _segment(), _COUNTS, with_total=True)
    return funnels.step_rates(
        counts,
        [
            ("lander_clickrate", "to_products", "_sessions"),
            ("product_clickrate", "to_fuzzy", "to_products"),
            ("fuzzy_clickrate", "to_carts", "to_fuzzy"),
            ("cart_clickrate", "to_shipping", "to_carts"),
            ("shipping_clickrate", "to_bill", "to_shipping"),
            ("billing_clickrate", "to_thankyou", "to_bill"),
        ],
    )


# Billing-page test


def billing_views(
    store: Store, urls: Sequence[str] = BILLING_URLS, window: tuple[str, str] = BILLING_WINDOW
) -> DataFrame:
    """Per (billing_version, session) in the test window: ``views``, its distinct views."""
    after, before = window
    return (
        store.pageviews.where(
            F.col("pageview_url").isin(list(urls))
            & (F.col("created_at") > seg.at(after))
            & (F.col("created_at") < seg.at(before))
        )
        .select(F.col("pageview_url").alias("billing_version"), "website_session_id", "website_pageview_id")
        .distinct()
        .groupBy("billing_version", "website_session_id")
        .agg(F.count(F.lit(1)).alias("views"))
    )


def _billing_sessions(store: Store, urls, window) -> DataFrame:
    return billing_views(store, urls, window).join(order_totals(store.orders), "website_session_id", "left")


def billing_revenue_per_session(
    store: Store, urls: Sequence[str] = BILLING_URLS, window: tuple[str, str] = BILLING_WINDOW
) -> DataFrame:
    """Revenue per billing session, each view paired with every order of its session."""
    return (
        _billing_sessions(store, urls, window)
        .groupBy("billing_version")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum(F.col("revenue") * F.col("views")).alias("_paired_revenue"),
        )
        .select(
            "billing_version",
            "sessions",
            seg.ratio(F.col("_paired_revenue"), F.col("sessions")).alias("revenue_per_billing_seen"),
        )
    )


def billing_revenue_per_unique_session(
    store: Store, urls: Sequence[str] = BILLING_URLS, window: tuple[str, str] = BILLING_WINDOW
) -> DataFrame:
    """Revenue per billing session, each session's orders counted once per version."""
    return (
        _billing_sessions(store, urls, window)
        .groupBy("billing_version")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("revenue").alias("_revenue"))
        .select(
            "billing_version",
            "sessions",
            seg.ratio(F.col("_revenue"), F.col("sessions")).alias("revenue_per_billing_seen"),
        )
    )


def billing_version_conversion(
    store: Store, urls: Sequence[str] = BILLING_URLS, window: tuple[str, str] = BILLING_WINDOW
) -> DataFrame:
    return (
        _billing_sessions(store, urls, window)
        .groupBy("billing_version")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.coalesce(F.sum("n_orders"), F.lit(0)).cast("bigint").alias("orders"),
        )
        .select(
            "billing_version",
            "sessions",
            "orders",
            seg.ratio(F.col("orders"), F.col("sessions")).alias("billing_to_order_rate"),
        )
    )


def _recent_billing(store: Store, urls, between) -> DataFrame:
    return store.pageviews.where(F.col("pageview_url").isin(list(urls)) & seg.between("created_at", *between))


def billing_recent_volume(
    store: Store, urls: Sequence[str] = BILLING_URLS, between: tuple[str, str] = BILLING_RECENT
) -> DataFrame:
    """Billing-page views (not sessions) in the recent window; reloads count."""
    return _recent_billing(store, urls, between).agg(
        F.count_distinct("website_pageview_id").alias("billing_session_past_month")
    )


def billing_recent_sessions(
    store: Store, urls: Sequence[str] = BILLING_URLS, between: tuple[str, str] = BILLING_RECENT
) -> DataFrame:
    return _recent_billing(store, urls, between).agg(
        F.count_distinct("website_session_id").alias("billing_sessions")
    )


def billing_experiment_value(store: Store, control: str = "/billing", variant: str = "/billing-2") -> DataFrame:
    arms = billing_revenue_per_session(store).agg(
        experiments.arm_value("billing_version", control, "revenue_per_billing_seen").alias("control_revenue"),
        experiments.arm_value("billing_version", variant, "revenue_per_billing_seen").alias("variant_revenue"),
    )
    row = experiments.collapse(
        {
            "control_revenue": (arms, "control_revenue"),
            "variant_revenue": (arms, "variant_revenue"),
            "volume": (billing_recent_volume(store), "billing_session_past_month"),
        }
    )
    lift = F.col("variant_revenue") - F.col("control_revenue")
    return row.select(
        "control_revenue",
        "variant_revenue",
        lift.alias("lift"),
        F.col("volume").cast("bigint").alias("volume"),
        (lift * F.col("volume")).alias("experiment_value"),
    )
