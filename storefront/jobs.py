"""Every analysis as a job of ``(spark, location)``.

``location`` is the folder holding the shop's tables (``<name>.parquet``). Each job reads
the tables there and returns its result as a lazy DataFrame with default parameters; jobs
that write tables put them below the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storefront.operators import (
    breaks,
    clickstream,
    cohorts,
    drivers,
    facts,
    navigation,
    products,
    profiles,
    reconciliation,
    refunds,
    survival,
    touches,
    visits,
)
from storefront.plans import audience, growth, modeling, reports, store_checks, traffic
from storefront.runtime import job_dir, run_dir
from storefront.sources.ingest import ingest_table
from storefront.sources.store import load_store, read_table, table_path
from storefront.sources.versioned import publish
from storefront.streaming import jobs as streams


def traffic_sources(spark: SparkSession, location: str) -> DataFrame:
    return traffic.traffic_sources(load_store(spark, location))


def channel_combinations(spark: SparkSession, location: str) -> DataFrame:
    return traffic.channel_combinations(load_store(spark, location))


def monthly_conversion_trend(spark: SparkSession, location: str) -> DataFrame:
    return traffic.monthly_conversion_trend(load_store(spark, location))


def monthly_campaign_split(spark: SparkSession, location: str) -> DataFrame:
    return traffic.monthly_campaign_split(load_store(spark, location))


def monthly_device_split(spark: SparkSession, location: str) -> DataFrame:
    return traffic.monthly_device_split(load_store(spark, location))


def monthly_channel_sessions(spark: SparkSession, location: str) -> DataFrame:
    return traffic.monthly_channel_sessions(load_store(spark, location))


def experiment_first_pageview(spark: SparkSession, location: str) -> DataFrame:
    return traffic.experiment_first_pageview(load_store(spark, location))


def session_first_pageviews(spark: SparkSession, location: str) -> DataFrame:
    return traffic.session_first_pageviews(load_store(spark, location))


def session_landing_pages(spark: SparkSession, location: str) -> DataFrame:
    return traffic.session_landing_pages(load_store(spark, location))


def landing_session_orders(spark: SparkSession, location: str) -> DataFrame:
    return traffic.landing_session_orders(load_store(spark, location))


def landing_page_conversion(spark: SparkSession, location: str) -> DataFrame:
    return traffic.landing_page_conversion(load_store(spark, location))


def device_landing_conversion(spark: SparkSession, location: str) -> DataFrame:
    return traffic.device_landing_conversion(load_store(spark, location))


def last_control_session(spark: SparkSession, location: str) -> DataFrame:
    return traffic.last_control_session(load_store(spark, location))


def sessions_since_experiment(spark: SparkSession, location: str) -> DataFrame:
    return traffic.sessions_since_experiment(load_store(spark, location))


def landing_experiment_value(spark: SparkSession, location: str) -> DataFrame:
    return traffic.landing_experiment_value(load_store(spark, location))


def landing_test_significance(spark: SparkSession, location: str) -> DataFrame:
    return traffic.landing_test_significance(load_store(spark, location))


def funnel_flags(spark: SparkSession, location: str) -> DataFrame:
    return traffic.funnel_flags(load_store(spark, location))


def funnel_counts(spark: SparkSession, location: str) -> DataFrame:
    return traffic.funnel_counts(load_store(spark, location))


def funnel_click_rates(spark: SparkSession, location: str) -> DataFrame:
    return traffic.funnel_click_rates(load_store(spark, location))


def billing_revenue_per_session(spark: SparkSession, location: str) -> DataFrame:
    return traffic.billing_revenue_per_session(load_store(spark, location))


def billing_revenue_per_unique_session(spark: SparkSession, location: str) -> DataFrame:
    return traffic.billing_revenue_per_unique_session(load_store(spark, location))


def billing_version_conversion(spark: SparkSession, location: str) -> DataFrame:
    return traffic.billing_version_conversion(load_store(spark, location))


def billing_recent_volume(spark: SparkSession, location: str) -> DataFrame:
    return traffic.billing_recent_volume(load_store(spark, location))


def billing_recent_sessions(spark: SparkSession, location: str) -> DataFrame:
    return traffic.billing_recent_sessions(load_store(spark, location))


def billing_experiment_value(spark: SparkSession, location: str) -> DataFrame:
    return traffic.billing_experiment_value(load_store(spark, location))


def quarterly_volume(spark: SparkSession, location: str) -> DataFrame:
    return growth.quarterly_volume(load_store(spark, location))


def quarterly_efficiency(spark: SparkSession, location: str) -> DataFrame:
    return growth.quarterly_efficiency(load_store(spark, location))


def monthly_efficiency(spark: SparkSession, location: str) -> DataFrame:
    return growth.monthly_efficiency(load_store(spark, location))


def quarterly_channel_orders(spark: SparkSession, location: str) -> DataFrame:
    return growth.quarterly_channel_orders(load_store(spark, location))


def quarterly_channel_conversion(spark: SparkSession, location: str) -> DataFrame:
    return growth.quarterly_channel_conversion(load_store(spark, location))


def monthly_channel_conversion(spark: SparkSession, location: str) -> DataFrame:
    return growth.monthly_channel_conversion(load_store(spark, location))


def channel_device_conversion(spark: SparkSession, location: str) -> DataFrame:
    return growth.channel_device_conversion(load_store(spark, location))


def products_sold(spark: SparkSession, location: str) -> DataFrame:
    return growth.products_sold(load_store(spark, location))


def product_catalog(spark: SparkSession, location: str) -> DataFrame:
    return growth.product_catalog(load_store(spark, location))


def monthly_product_margin(spark: SparkSession, location: str) -> DataFrame:
    return growth.monthly_product_margin(load_store(spark, location))


def monthly_primary_product_sales(spark: SparkSession, location: str) -> DataFrame:
    return growth.monthly_primary_product_sales(load_store(spark, location))


def product_page_views(spark: SparkSession, location: str) -> DataFrame:
    return growth.product_page_views(load_store(spark, location))


def product_page_clickthrough(spark: SparkSession, location: str) -> DataFrame:
    return growth.product_page_clickthrough(load_store(spark, location))


def orders_since_launch(spark: SparkSession, location: str) -> DataFrame:
    return growth.orders_since_launch(load_store(spark, location))


def cross_sell_matrix(spark: SparkSession, location: str) -> DataFrame:
    return growth.cross_sell_matrix(load_store(spark, location))


def table_inventory(spark: SparkSession, location: str) -> DataFrame:
    return store_checks.table_inventory(load_store(spark, location))


def key_violations(spark: SparkSession, location: str) -> DataFrame:
    return store_checks.key_violations(load_store(spark, location))


def monthly_landing_page_conversion(spark: SparkSession, location: str) -> DataFrame:
    return audience.monthly_landing_page_conversion(load_store(spark, location))


def page_transition_counts(spark: SparkSession, location: str) -> DataFrame:
    return audience.page_transition_counts(load_store(spark, location))


def approx_monthly_visitors(spark: SparkSession, location: str) -> DataFrame:
    return audience.approx_monthly_visitors(load_store(spark, location))


def approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return audience.approx_order_value_quantiles(load_store(spark, location))


def session_facts(spark: SparkSession, location: str) -> DataFrame:
    """Write the session-facts table to a new run folder and return it as read back."""
    return store_checks.write_session_facts(load_store(spark, location), run_dir(spark, "session_facts"))


def ingest_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Clean website_sessions into the job's own folder; quarantined rows go beside it."""
    out = job_dir(spark, "ingest_sessions", location)
    return ingest_table(spark, table_path(location, "website_sessions"), "website_sessions", out + "/table", out + "/quarantine").clean


def ingest_pageviews(spark: SparkSession, location: str) -> DataFrame:
    """Clean website_pageviews into the job's own folder; quarantined rows go beside it."""
    out = job_dir(spark, "ingest_pageviews", location)
    return ingest_table(spark, table_path(location, "website_pageviews"), "website_pageviews", out + "/table", out + "/quarantine").clean


def ingest_orders(spark: SparkSession, location: str) -> DataFrame:
    """Clean store_orders into the job's own folder; quarantined rows go beside it."""
    out = job_dir(spark, "ingest_orders", location)
    return ingest_table(spark, table_path(location, "store_orders"), "store_orders", out + "/table", out + "/quarantine").clean


def ingest_order_items(spark: SparkSession, location: str) -> DataFrame:
    """Clean order_items into the job's own folder; quarantined rows go beside it."""
    out = job_dir(spark, "ingest_order_items", location)
    return ingest_table(spark, table_path(location, "order_items"), "order_items", out + "/table", out + "/quarantine").clean


def stream_pageviews_ingest(spark: SparkSession, location: str) -> DataFrame:
    out = job_dir(spark, "stream_pageviews_ingest", location)
    return streams.ingest_pageviews(spark, table_path(location, "website_pageviews"), out + "/table", out + "/checkpoint")


def stream_daily_source_sessions(spark: SparkSession, location: str) -> DataFrame:
    out = job_dir(spark, "stream_daily_source_sessions", location)
    return streams.daily_source_sessions(spark, table_path(location, "website_sessions"), out + "/table", out + "/checkpoint")


def stream_hourly_revenue(spark: SparkSession, location: str) -> DataFrame:
    out = job_dir(spark, "stream_hourly_revenue", location)
    return streams.hourly_revenue(spark, table_path(location, "store_orders"), out + "/table", out + "/checkpoint")


def stream_daily_page_views(spark: SparkSession, location: str) -> DataFrame:
    out = job_dir(spark, "stream_daily_page_views", location)
    return streams.daily_page_views(spark, table_path(location, "website_pageviews"), out + "/table", out + "/checkpoint")


def upsert_orders(spark: SparkSession, location: str) -> DataFrame:
    out = job_dir(spark, "upsert_orders", location)
    return streams.upsert_orders(spark, table_path(location, "store_orders"), out + "/table", out + "/checkpoint")


def stream_session_order_match(spark: SparkSession, location: str) -> DataFrame:
    out = job_dir(spark, "stream_session_order_match", location)
    return streams.session_order_match(
        spark,
        table_path(location, "website_sessions"),
        table_path(location, "store_orders"),
        out + "/table",
        out + "/checkpoint",
    )


def traffic_analysis_report(spark: SparkSession, location: str) -> DataFrame:
    """Write every traffic-script report to its own folder in a new run folder."""
    return reports.traffic_analysis_report(load_store(spark, location), run_dir(spark, "traffic_analysis_report"))


def growth_analysis_report(spark: SparkSession, location: str) -> DataFrame:
    """Write every growth-script report to its own folder in a new run folder."""
    return reports.growth_analysis_report(load_store(spark, location), run_dir(spark, "growth_analysis_report"))


def conversion_propensity_model(spark: SparkSession, location: str) -> DataFrame:
    return modeling.conversion_propensity_model(load_store(spark, location))


def monthly_revenue_forecast(spark: SparkSession, location: str) -> DataFrame:
    return modeling.monthly_revenue_forecast(load_store(spark, location))


def channel_removal_attribution(spark: SparkSession, location: str) -> DataFrame:
    return modeling.channel_removal_attribution(load_store(spark, location))


def billing_lift_interval(spark: SparkSession, location: str) -> DataFrame:
    return modeling.billing_lift_interval(load_store(spark, location))


def landing_page_bounce_rates(spark: SparkSession, location: str) -> DataFrame:
    return audience.landing_page_bounce_rates(load_store(spark, location))


def repeat_session_conversion(spark: SparkSession, location: str) -> DataFrame:
    return audience.repeat_session_conversion(load_store(spark, location))


def reconcile_refunds(spark: SparkSession, location: str) -> DataFrame:
    """Write net revenue per order into the job's own folder, and rejected refunds beside it."""
    store, out = load_store(spark, location), job_dir(spark, "reconcile_refunds", location)
    net, rejected = refunds.settle(read_table(spark, location, "order_item_refunds"), store.items, store.orders)
    publish(rejected, out + "/quarantine")
    return publish(net, out + "/table")


def monthly_product_refund_rates(spark: SparkSession, location: str) -> DataFrame:
    return refunds.product_refund_rates(load_store(spark, location).items, read_table(spark, location, "order_item_refunds"), "month")


def clean_clickstream(spark: SparkSession, location: str) -> DataFrame:
    """Write clean journeys into the job's own folder, and the views of crawlers beside them."""
    out = job_dir(spark, "clean_clickstream", location)
    clean, crawled = clickstream.clean_journeys(load_store(spark, location).pageviews)
    publish(crawled, out + "/crawlers")
    return publish(clean, out + "/table")


def abandoned_carts(spark: SparkSession, location: str) -> DataFrame:
    store = load_store(spark, location)
    return clickstream.abandoned_carts(store.sessions, store.pageviews, store.orders)


def acquisition_cohort_value(spark: SparkSession, location: str) -> DataFrame:
    store = load_store(spark, location)
    return cohorts.acquisition_value(store.sessions, store.orders)


def product_launch_impact(spark: SparkSession, location: str) -> DataFrame:
    store = load_store(spark, location)
    return products.launch_impact(store.products, store.sessions, store.orders, store.items)


def last_paid_touch_credit(spark: SparkSession, location: str) -> DataFrame:
    store = load_store(spark, location)
    return touches.last_paid_touch(store.sessions, store.orders)


def rolling_monthly_visitors(spark: SparkSession, location: str) -> DataFrame:
    """Distinct visitors of the last 28 days for each day; new sessions are summarised, old ones never read again."""
    out = job_dir(spark, "rolling_monthly_visitors", location)
    return streams.rolling_visitors(spark, table_path(location, "website_sessions"), out + "/table", out + "/checkpoint")


def visits_by_inactivity(spark: SparkSession, location: str) -> DataFrame:
    store = load_store(spark, location)
    return visits.visits_by_gap(store.sessions, store.pageviews)


def time_to_first_order(spark: SparkSession, location: str) -> DataFrame:
    store = load_store(spark, location)
    return survival.time_to_first_order(store.sessions, store.orders)


def conversion_breaks(spark: SparkSession, location: str) -> DataFrame:
    store = load_store(spark, location)
    return breaks.conversion_breaks(facts.session_facts(store.sessions, store.orders))


def conversion_change_drivers(spark: SparkSession, location: str) -> DataFrame:
    store = load_store(spark, location)
    return drivers.conversion_change_drivers(facts.session_facts(store.sessions, store.orders))


def reconcile_orders(spark: SparkSession, location: str) -> DataFrame:
    """Write clean orders and their lines into the job's own folder, and those with faults beside them."""
    store, out = load_store(spark, location), job_dir(spark, "reconcile_orders", location)
    checked = publish(reconciliation.check_orders(store.orders, store.items), out + "/checks")
    for name, rows in (("orders", store.orders), ("lines", store.items)):
        clean, faulty = reconciliation.split_by_faults(rows, checked)
        publish(clean, f"{out}/clean_{name}")
        publish(faulty, f"{out}/quarantine_{name}")
    return checked


def visitor_profiles(spark: SparkSession, location: str) -> DataFrame:
    """Write one profile per visitor into the job's own folder."""
    store = load_store(spark, location)
    table = profiles.visitor_profiles(store.sessions, store.orders, store.items, read_table(spark, location, "order_item_refunds"))
    return publish(table, job_dir(spark, "visitor_profiles", location) + "/table")


def revenue_by_all_cuts(spark: SparkSession, location: str) -> DataFrame:
    return growth.revenue_by_all_cuts(load_store(spark, location))


def page_importance(spark: SparkSession, location: str) -> DataFrame:
    journeys, _ = clickstream.clean_journeys(load_store(spark, location).pageviews)
    return navigation.page_importance(journeys)


def frequent_page_paths(spark: SparkSession, location: str) -> DataFrame:
    store = load_store(spark, location)
    journeys, _ = clickstream.clean_journeys(store.pageviews)
    return navigation.frequent_paths(journeys, store.orders)
