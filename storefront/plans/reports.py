"""Run a whole analysis script: every named report over one store, each written to its folder.

All reports of a run read the same :class:`Store`, whose tables fixed their file listings
when they were loaded, so files arriving mid-run do not make reports disagree.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from storefront.functions import segments as seg
from storefront.plans import growth, traffic
from storefront.sources.store import Store

Report = Callable[[Store], DataFrame]

TRAFFIC_ANALYSIS: Mapping[str, Report] = {
    "traffic_sources": traffic.traffic_sources,
    "monthly_conversion_trend": traffic.monthly_conversion_trend,
    "monthly_campaign_split": traffic.monthly_campaign_split,
    "monthly_device_split": traffic.monthly_device_split,
    "channel_combinations": traffic.channel_combinations,
    "monthly_channel_sessions": traffic.monthly_channel_sessions,
    "experiment_first_pageview": traffic.experiment_first_pageview,
    "session_first_pageviews": traffic.session_first_pageviews,
    "session_landing_pages": traffic.session_landing_pages,
    "landing_session_orders": traffic.landing_session_orders,
    "landing_page_conversion": traffic.landing_page_conversion,
    "last_control_session": traffic.last_control_session,
    "sessions_since_experiment": traffic.sessions_since_experiment,
    "landing_experiment_value": traffic.landing_experiment_value,
    "funnel_flags": traffic.funnel_flags,
    "funnel_counts": traffic.funnel_counts,
    "funnel_click_rates": traffic.funnel_click_rates,
    "billing_revenue_per_session": traffic.billing_revenue_per_session,
    "billing_recent_volume": traffic.billing_recent_volume,
    "billing_experiment_value": traffic.billing_experiment_value,
}

GROWTH_ANALYSIS: Mapping[str, Report] = {
    "quarterly_volume": growth.quarterly_volume,
    "quarterly_efficiency": growth.quarterly_efficiency,
    "quarterly_channel_orders": growth.quarterly_channel_orders,
    "quarterly_channel_conversion": growth.quarterly_channel_conversion,
    "products_sold": growth.products_sold,
    "product_catalog": growth.product_catalog,
    "monthly_product_margin": growth.monthly_product_margin,
    "product_page_views": growth.product_page_views,
    "product_page_clickthrough": growth.product_page_clickthrough,
    "orders_since_launch": growth.orders_since_launch,
    "cross_sell_matrix": growth.cross_sell_matrix,
}


def write_report(df: DataFrame, path: str) -> int:
    """Write ``df`` to ``path`` and return its row count, observed during the write."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(seen.get["rows"])


def run_reports(store: Store, reports: Mapping[str, Report], out_dir: str, parallel: int = 4) -> DataFrame:
    """Write each report to ``<out_dir>/<name>`` and return ``report, rows`` per report.

    Reports are independent Spark jobs; up to ``parallel`` of them are submitted at once
    so that small reports do not leave the cluster idle between jobs.
    """
    spark = store.sessions.sparkSession
    names = list(reports)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        rows = list(pool.map(lambda n: write_report(reports[n](store), f"{out_dir}/{n}"), names))
    return spark.createDataFrame(list(zip(names, rows)), "report string, rows bigint")


def with_early_sessions(store: Store, path: str) -> Store:
    """The store with only the sessions that the traffic analysis covers, written to ``path``.

    All its reports look at sessions before the cutoff, and most of them read the table twice.
    """
    store.sessions.where(seg.before("created_at", traffic.CUTOFF)).write.mode("overwrite").parquet(path)
    return replace(store, sessions=store.sessions.sparkSession.read.parquet(path))


def with_test_pageviews(store: Store, path: str) -> Store:
    """The store with only those page views that the traffic analysis needs, written to ``path``.

    These are all views of the landing-page test's cohort, the view with which that test began, and
    everyone's views of the billing pages while these were compared. Some fifteen reports build on
    them, so the whole table is read for them here instead of by each.
    """
    cohort = store.sessions.where(seg.paid(*traffic.COHORT) & seg.before("created_at", traffic.CUTOFF))
    cohort = cohort.select("website_session_id", F.lit(True).alias("in_cohort"))
    began = F.col("website_pageview_id") == traffic.experiment_first_pageview(store).scalar()
    compared = seg.between("created_at", *traffic.BILLING_WINDOW) | seg.between("created_at", *traffic.BILLING_RECENT)
    billing = F.col("pageview_url").isin(list(traffic.BILLING_URLS)) & compared
    views = store.pageviews.join(cohort, "website_session_id", "left").where(F.col("in_cohort") | began | billing)
    views.select(store.pageviews.columns).write.mode("overwrite").parquet(path)
    return replace(store, pageviews=store.pageviews.sparkSession.read.parquet(path))


def traffic_analysis_report(store: Store, out_dir: str) -> DataFrame:
    store = with_early_sessions(store, f"{out_dir}/early_sessions")
    return run_reports(with_test_pageviews(store, f"{out_dir}/test_pageviews"), TRAFFIC_ANALYSIS, out_dir)


def growth_analysis_report(store: Store, out_dir: str) -> DataFrame:
    return run_reports(store, GROWTH_ANALYSIS, out_dir)
