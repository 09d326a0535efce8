"""Hand-computed results for refunds, clean journeys, abandoned carts, visitor cohorts and launches."""

import datetime as dt
from decimal import Decimal

import pytest

from storefront import jobs
from storefront.operators import clickstream, cohorts, products, refunds
from storefront.sources import schemas
from storefront.sources.store import load_store, read_table
from tests.conftest import data_dir

DAY = dt.datetime(2014, 1, 10)


def on(days, seconds=0):
    return DAY + dt.timedelta(days=days, seconds=seconds)


def usd(amount):
    return Decimal(amount).quantize(Decimal("0.01"))


def orders(spark, rows):
    """(id, time, session, user, price)"""
    return spark.createDataFrame([(i, at, s, u, 1, 1, usd(p), usd(1)) for i, at, s, u, p in rows], schemas.ORDERS)


def items(spark, rows):
    """(id, time, order, product, price)"""
    return spark.createDataFrame([(i, at, o, p, 1, usd(x), usd(1)) for i, at, o, p, x in rows], schemas.ORDER_ITEMS)


def sessions(spark, rows):
    """(id, time, user, source)"""
    return spark.createDataFrame([(i, at, u, 0, src, None, "desktop", None) for i, at, u, src in rows], schemas.SESSIONS)


def views(spark, rows):
    """(id, session, url)"""
    return spark.createDataFrame([(i, on(0, i), s, url) for i, s, url in rows], schemas.PAGEVIEWS)


def paid_back(spark, rows):
    """(id, line, amount)"""
    return spark.createDataFrame([(i, on(40), line, usd(x)) for i, line, x in rows], schemas.REFUNDS)


def test_refunds_that_cannot_be_right_are_rejected(spark):
    sold = orders(spark, [(1, on(0), 1, 1, 80), (1, on(0), 1, 1, 80), (2, on(0), 2, 2, 50), (3, on(0), 3, 3, 50)])
    lines = items(spark, [(1, on(0), 1, 1, 50), (2, on(0), 1, 2, 30), (3, on(0), 2, 1, 50), (4, on(0), 9, 1, 50)])
    back = paid_back(
        spark,
        [(1, 1, 20), (2, 1, 30), (2, 1, 30), (3, 2, -5), (4, 2, 10), (5, 3, 50), (6, 3, 50), (7, 4, 5), (8, 77, 5)],
    )
    net, rejected = refunds.settle(back, lines, sold)
    assert sorted((r.order_id, r.refunded_usd, r.net_usd) for r in net.collect()) == [(1, 60, 20), (2, 0, 50), (3, 0, 50)]
    assert sorted(r.order_item_refund_id for r in rejected.collect()) == [3, 5, 6, 7, 8]
    assert rejected.columns == back.columns


def test_refund_counts_in_the_month_of_its_sale(spark):
    lines = items(spark, [(1, on(0), 1, 1, 50), (1, on(0), 1, 1, 50), (2, on(0), 2, 1, 50), (3, on(30), 3, 1, 50)])
    got = refunds.product_refund_rates(lines, paid_back(spark, [(1, 1, 20), (2, 1, 50), (3, 9, 1)]), "month")
    assert [tuple(r) for r in got.collect()] == [(2014, 1, 1, 2, 1, 0.5, 100, 70), (2014, 2, 1, 1, 0, 0.0, 50, None)]


def test_journeys_have_one_spelling_and_no_reloads_or_crawlers(spark):
    raw = views(
        spark,
        [(1, 1, " /Home/?a=/b#c"), (1, 1, " /Home/?a=/b#c"), (2, 1, "/home"), (3, 1, "#top"), (4, 1, "/home//"), (5, 2, "/a"), (6, 2, "/b"), (7, 2, "/b"), (8, 2, "/c"), (8, 2, "/c"), (9, 2, "/d")],
    )
    clean, crawled = clickstream.clean_journeys(raw, max_views=4)
    assert sorted((r.website_pageview_id, r.page, r.view_number) for r in clean.collect()) == [(1, "/home", 1), (3, "/", 2), (4, "/home", 3)]
    assert sorted((r.website_pageview_id, r.pageview_url) for r in crawled.collect()) == [(5, "/a"), (6, "/b"), (7, "/b"), (8, "/c"), (9, "/d")]


def test_carts_are_abandoned_unless_the_visitor_orders_later(spark):
    came = sessions(spark, [(i, on(0), u, None) for i, u in ((1, 1), (2, 2), (3, 3), (4, 4), (5, 4))])
    seen = views(
        spark,
        [(1, 1, "/cart"), (2, 2, "/a"), (3, 2, "/cart"), (4, 2, "/cart"), (5, 2, "/b"), (6, 3, "/cart"), (7, 4, "/cart"), (8, 5, "/Cart"), (9, 99, "/cart")],
    )
    placed = orders(spark, [(1, on(-9), 1, 7, 5), (2, on(-1), 50, 2, 5), (3, on(3), 51, 3, 5)])
    got = clickstream.abandoned_carts(came, seen, placed)
    assert sorted(map(tuple, got.collect())) == [(2, 2, on(0, 3), "/a", "/b"), (4, 4, on(0, 7), None, "/cart")]


def test_cohort_follows_visitors_by_month(spark):
    came = sessions(spark, [(2, on(0), 1, "g"), (1, on(0), 1, None), (3, on(31), 1, "g"), (4, on(1), 2, None)])
    placed = orders(spark, [(1, on(-20), 1, 1, 99), (2, on(2), 5, 1, 10), (2, on(2), 5, 1, 10), (3, on(70), 5, 2, 30), (4, on(2), 5, 8, 99)])
    got = cohorts.acquisition_value(came, placed)
    assert sorted(map(tuple, got.collect())) == [
        (2014, 1, None, 0, 2, 2, 1, 10, 5.0),
        (2014, 1, None, 1, 2, 1, 0, None, 5.0),
        (2014, 1, None, 2, 2, 0, 1, 30, 20.0),
    ]


def test_launch_windows_are_half_open(spark):
    catalog = spark.createDataFrame([(1, on(0), "bear"), (2, on(900), "gift")], schemas.PRODUCTS)
    came = sessions(spark, [(1, on(-30), 1, None), (2, on(-30, -1), 1, None), (3, on(0), 1, None), (4, on(30), 1, None), (5, on(29), 1, None)])
    placed = orders(spark, [(1, on(50), 3, 1, 10), (2, on(0), 3, 1, 30), (3, on(0), 4, 1, 99)])
    lines = items(spark, [(1, on(0), 1, 1, 5), (2, on(0), 1, 1, 5), (3, on(0), 2, 2, 30)])
    got = products.launch_impact(catalog, came, placed, lines)
    assert sorted(map(tuple, got.collect())) == [
        (1, on(0), 1, 2, 0, 2, 1, 0.0, 1.0, None, 20.0),
        (2, on(900), 0, 0, 0, 0, 0, None, None, None, None),
    ]


def test_every_refund_is_settled_or_set_aside_in_each_run(spark):
    folder = data_dir("odd")
    first, again = (sorted(map(tuple, jobs.reconcile_refunds(spark, folder).collect())) for _ in range(2))
    assert first == again
    store, back = load_store(spark, folder), read_table(spark, folder, "order_item_refunds")
    net, rejected = refunds.settle(back, store.items, store.orders)
    total = lambda df, column: df.selectExpr(f"coalesce(sum({column}), 0)").first()[0]
    assert total(net, "refunded_usd") + total(rejected, "refund_amount_usd") == total(back.distinct(), "refund_amount_usd")


@pytest.mark.parametrize("name", ["abandoned_carts", "acquisition_cohort_value", "product_launch_impact", "monthly_product_refund_rates"])
def test_no_row_meets_every_other(spark, name):
    plan = getattr(jobs, name)(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
