"""Hand-computed results of the reports on the seven-session shop."""

import pytest

from storefront import jobs
from storefront.plans import reports, traffic
from storefront.sources.store import load_store
from tests.conftest import data_dir
from tests.shop_fixture import write_shop


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_shop(spark, str(tmp_path_factory.mktemp("shop")))


def rows(spark, shop, name):
    return [tuple(r) for r in getattr(jobs, name)(spark, shop).collect()]


def test_order_counts_in_its_session_month(spark, shop):
    assert rows(spark, shop, "monthly_conversion_trend") == [(2012, 6, 2, 1, 0.5), (2012, 7, 2, 0, 0.0)]


def test_boundaries_are_computed(spark, shop):
    assert rows(spark, shop, "experiment_first_pageview") == [(2,)]
    assert rows(spark, shop, "last_control_session") == [(1,)]
    assert rows(spark, shop, "sessions_since_experiment") == [(3,)]


def test_id_floor_applies_before_first_view(spark, shop):
    assert rows(spark, shop, "landing_page_conversion") == [("/lander-1", 2, 1, 0.5)]


def test_device_split_keeps_sessions_and_orders_once(spark, shop):
    assert rows(spark, shop, "device_landing_conversion") == [
        ("desktop", "/lander-1", 1, 0, 0.0),
        ("mobile", "/lander-1", 1, 1, 1.0),
    ]


def test_missing_arm_gives_null_value(spark, shop):
    assert rows(spark, shop, "landing_experiment_value") == [(None, 3, None, None)]
    (sig,) = rows(spark, shop, "landing_test_significance")
    assert sig[0] is None and sig[2] is None and sig[3] is None and sig[4] is None


def test_funnel_window_is_closed_at_midnight(spark, shop):
    assert sorted(r[0] for r in rows(spark, shop, "funnel_flags")) == [1, 2, 3]


def test_funnel_counts_precedence_and_empty_sessions(spark, shop):
    assert sorted(rows(spark, shop, "funnel_counts")) == [
        ("check logic", 0, 0, 0, 0, 0, 0),
        ("saw_homepage", 1, 0, 0, 0, 0, 0),
        ("saw_landerpage", 1, 0, 1, 0, 0, 0),
    ]


def test_funnel_rates_with_zero_denominators(spark, shop):
    assert ("saw_landerpage", 1.0, 0.0, None, 0.0, None, None) in rows(spark, shop, "funnel_click_rates")


def test_billing_reload_counts_revenue_again(spark, shop):
    assert sorted(rows(spark, shop, "billing_revenue_per_session")) == [("/billing", 1, None), ("/billing-2", 1, 100.0)]
    assert sorted(rows(spark, shop, "billing_revenue_per_unique_session")) == [
        ("/billing", 1, None),
        ("/billing-2", 1, 50.0),
    ]


def test_billing_volume_counts_views(spark, shop):
    assert rows(spark, shop, "billing_recent_volume") == [(3,)]
    assert rows(spark, shop, "billing_recent_sessions") == [(2,)]


def test_quarterly_efficiency_nulls_and_two_orders(spark, shop):
    got = rows(spark, shop, "quarterly_efficiency")
    assert (2012, 3, 0.0, None, None) in got
    assert (2014, 4, 2.0, 110.0, 220.0) in got


def test_channels_are_independent(spark, shop):
    got = rows(spark, shop, "quarterly_channel_orders")
    assert (2012, 4, 0, 0, 1, 1, 0) in got
    assert (2014, 4, 0, 0, 0, 0, 0) in got


def test_unsold_products_are_null(spark, shop):
    got = [tuple(float(v) if v is not None else None for v in r) for r in rows(spark, shop, "monthly_product_margin")]
    assert (2014, 12, 100, 60, 120, 70, None, None, None, None, 220, 130) in got


def test_clickthrough_counts_a_session_in_two_months(spark, shop):
    assert rows(spark, shop, "product_page_clickthrough") == [
        (2012, 6, 2, 1, 0.5, 1, 0.5),
        (2012, 7, 1, 1, 1.0, 1, 1.0),
    ]


def test_repeated_addon_counts_once(spark, shop):
    assert rows(spark, shop, "cross_sell_matrix") == [(1, 2, 0, 1, 0, 0, 0.0, 0.5, 0.0, 0.0)]


def test_campaigns_and_devices_of_one_source(spark, shop):
    assert rows(spark, shop, "monthly_campaign_split") == [(2012, 6, 2, 1, 0, 0), (2012, 7, 2, 0, 0, 0)]
    assert rows(spark, shop, "monthly_device_split") == [(2012, 6, 1, 0, 1, 1), (2012, 7, 1, 0, 1, 0)]


def test_monthly_channels_tell_organic_from_direct(spark, shop):
    assert rows(spark, shop, "monthly_channel_sessions") == [(2012, 6, 2, 0, 0, 0), (2012, 7, 2, 0, 0, 0), (2012, 10, 0, 0, 1, 1)]


def test_channel_conversion_is_null_without_sessions(spark, shop):
    assert rows(spark, shop, "quarterly_channel_conversion") == [
        (2012, 2, 0.5, None, None, None, None),
        (2012, 3, 0.0, None, None, None, None),
        (2012, 4, None, None, 1.0, 1.0, 0.0),
        (2014, 4, None, None, None, None, None),
    ]


def test_funnel_flags_per_session(spark, shop):
    assert sorted(rows(spark, shop, "funnel_flags")) == [
        (1, 1, 1, 1, 0, 0, 0, 0, 0),
        (2, 0, 1, 1, 0, 1, 0, 0, 0),
        (3, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_report_runs_write_every_report(spark, shop, scratch):
    store = load_store(spark, shop)
    for run, one, want in (
        (reports.traffic_analysis_report, "monthly_device_split", [(2012, 6, 1, 0, 1, 1), (2012, 7, 1, 0, 1, 0)]),
        (reports.growth_analysis_report, "products_sold", [(1,), (2,)]),
    ):
        counts = run(store, scratch).collect()
        assert all(spark.read.parquet(f"{scratch}/{r.report}").count() == r.rows for r in counts)
        assert sorted(map(tuple, spark.read.parquet(f"{scratch}/{one}").collect())) == want


def test_traffic_reports_share_one_pass_over_page_views(spark, shop, scratch):
    store = load_store(spark, shop)
    shared = reports.with_test_pageviews(store, f"{scratch}/views")
    for name, report in reports.TRAFFIC_ANALYSIS.items():
        got = report(shared)
        assert not any("website_pageviews" in file for file in got.inputFiles()), name
        assert sorted(map(str, got.collect())) == sorted(map(str, report(store).collect())), name


@pytest.mark.parametrize("folder", ["shop", "odd"])
def test_traffic_reports_read_only_what_they_cover(spark, shop, scratch, folder):
    store = load_store(spark, shop if folder == "shop" else data_dir(folder))
    small = reports.with_test_pageviews(reports.with_early_sessions(store, f"{scratch}/sessions"), f"{scratch}/views")
    for name, report in reports.TRAFFIC_ANALYSIS.items():
        got = report(small)
        assert not any("website_" in file for file in got.inputFiles()), name
        assert sorted(map(str, got.collect())) == sorted(map(str, report(store).collect())), name
    # everyone's views of the tested pages, but for the first, only matter while billing pages are compared
    first = traffic.experiment_first_pageview(store).first()[0]
    cohort = small.sessions.where("utm_source = 'gsearch' and utm_campaign = 'nonbrand'")
    others = small.pageviews.join(cohort, "website_session_id", "left_anti").where(f"website_pageview_id != {first}")
    assert {r.pageview_url for r in others.select("pageview_url").distinct().collect()} <= set(traffic.BILLING_URLS)
