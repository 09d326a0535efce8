"""Physical-plan properties the reports rely on for scale, and partition-count invariance."""

import pytest

from storefront import jobs
from tests.conftest import data_dir

TRENDS = [
    "monthly_conversion_trend",
    "monthly_campaign_split",
    "monthly_device_split",
    "monthly_channel_sessions",
    "quarterly_volume",
    "quarterly_efficiency",
    "quarterly_channel_orders",
    "quarterly_channel_conversion",
    "monthly_efficiency",
    "monthly_channel_conversion",
    "channel_device_conversion",
    "cross_sell_matrix",
]

ALL_BATCH = TRENDS + [
    "traffic_sources",
    "session_landing_pages",
    "landing_experiment_value",
    "funnel_click_rates",
    "billing_experiment_value",
    "product_page_clickthrough",
    "page_transition_counts",
    "key_violations",
    "monthly_landing_page_conversion",
    "channel_removal_attribution",
    "billing_lift_interval",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TRENDS)
def test_trend_plans_have_no_expand(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "Expand" not in plan


@pytest.mark.parametrize("name", ALL_BATCH)
def test_no_cartesian_products_or_row_udfs(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan


def test_filters_reach_the_scan(spark):
    plan = plan_of(jobs.monthly_conversion_trend(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(utm_source), IsNotNull(created_at), EqualTo(utm_source,gsearch)" in plan


@pytest.mark.parametrize("name", ["monthly_efficiency", "page_transition_counts", "cross_sell_matrix"])
def test_results_do_not_depend_on_partitioning(spark, name):
    folder = data_dir("odd")
    base = sorted(map(tuple, getattr(jobs, name)(spark, folder).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(map(tuple, getattr(jobs, name)(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other
