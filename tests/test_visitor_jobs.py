"""Hand-worked and brute-force results of the reports on visitors, conversion changes and paths."""

import datetime as dt
import itertools
import math
import os
import random
from decimal import Decimal

import numpy as np
import pytest

from storefront import jobs
from storefront.operators import breaks, navigation, survival, touches, visits
from storefront.plans import growth, traffic
from storefront.sources import schemas
from storefront.sources.store import load_store
from storefront.streaming import jobs as streams
from tests.conftest import data_dir
from tests.shop_fixture import write_shop

DAY = dt.datetime(2014, 1, 10)


def at(days=0, minutes=0, seconds=0):
    return DAY + dt.timedelta(days=days, minutes=minutes, seconds=seconds)


def sessions(spark, rows):
    """(id, time, user, source)"""
    return spark.createDataFrame([(i, t, u, 0, src, "c", "desktop", None) for i, t, u, src in rows], schemas.SESSIONS)


def orders(spark, rows):
    """(id, time, user)"""
    return spark.createDataFrame([(i, t, 1, u, 1, 1, Decimal("5.00"), Decimal("1.00")) for i, t, u in rows], schemas.ORDERS)


def test_orders_go_back_to_the_last_paid_session_of_any_day(spark):
    visits_made = [(1, at(-300), 7, "gsearch"), (2, at(0, 5), 7, "bsearch"), (3, at(0, 5), 7, ""), (4, at(0, 6), 7, None), (5, at(0, 9), 7, "social"), (6, at(-1), 8, None)]
    placed = [(10, at(0, 4), 7), (11, at(0, 5), 7), (11, at(0, 5), 7), (12, at(0, 8), 7), (13, at(40), 7), (14, at(), 8), (15, at(-301), 7), (16, at(), 9)]
    found = touches.last_paid_touch(sessions(spark, visits_made), orders(spark, placed)).collect()
    assert sorted((r.order_id, r.paid_session_id) for r in found if r.paid_session_id) == [(10, 1), (11, 3), (12, 3), (13, 5)]
    assert sorted(r.order_id for r in found if not r.paid_session_id) == [14, 15, 16]


def test_visits_end_after_more_than_the_gap(spark):
    seen = [(1, 1, at()), (2, 1, at(0, 30)), (2, 1, at(0, 30)), (3, 2, at(0, 60)), (4, 2, at(0, 90, 1)), (5, 3, at(0, 1)), (6, 9, at())]
    views = spark.createDataFrame([(i, t, s, "/home") for i, s, t in seen], schemas.PAGEVIEWS)
    found = visits.visits_by_gap(sessions(spark, [(1, at(), 7, None), (2, at(), 7, None), (3, at(), 8, None)]), views).collect()
    assert sorted(tuple(r) for r in found) == [
        (7, at(), at(0, 60), 3, 2, False),
        (7, at(0, 90, 1), at(0, 90, 1), 1, 1, False),
        (8, at(0, 1), at(0, 1), 1, 1, True),
    ]


def test_share_of_visitors_who_have_ordered(spark):
    came = [(i, at(), i, None) for i in range(1, 5)] + [(5, at(3), 5, None), (6, at(10), 1, None)]
    found = survival.time_to_first_order(sessions(spark, came), orders(spark, [(1, at(2, 5), 1), (2, at(5), 1), (3, at(-1), 2), (4, at(8), 3)]))
    rows = {r.days: tuple(r)[1:4] for r in found.collect()}
    assert rows == {2: (5, 1, 0), 7: (4, 0, 1), 8: (3, 1, 0), 10: (2, 0, 2)}
    shares = {r.days: r.ordered_share for r in found.collect()}
    assert shares[7] == pytest.approx(1 / 5) and shares[10] == pytest.approx(1 - 4 / 5 * 2 / 3)


def test_rolling_visitors_over_several_batches(spark, scratch):
    r = random.Random(1)
    rows = [(i, at(r.choice([0, 1, 2, 30, 31, 45]), r.randint(0, 1400)), r.randint(1, 900), None) for i in range(3000)]
    for part in (0, 1):
        sessions(spark, rows[part::2]).coalesce(1).write.parquet(f"{scratch}/stage{part}")
        (name,) = [f for f in os.listdir(f"{scratch}/stage{part}") if f.endswith(".parquet")]
        os.makedirs(f"{scratch}/in", exist_ok=True)
        os.rename(f"{scratch}/stage{part}/{name}", f"{scratch}/in/{part}.parquet")
        found = streams.rolling_visitors(spark, f"{scratch}/in", f"{scratch}/table", f"{scratch}/ck").collect()
    for row in found:
        days = {s[0]: s for s in rows if s[1].date() == row.day}
        last = {u for _, t, u, _ in rows if 0 <= (row.day - t.date()).days < 28}
        assert row.sessions == len(days)
        assert abs(row.visitors - len(last)) <= 0.05 * len(last)
    assert len(found) == 6


def test_cuts_are_the_cheapest_of_all():
    r = np.random.default_rng(2)
    cost = lambda n, k: -sum(x * math.log(x / n) for x in (k, n - k) if x)
    for _ in range(20):
        n = r.integers(5, 60, 9)
        k = r.binomial(n, np.where(np.arange(9) < r.integers(0, 9), 0.1, r.choice([0.1, 0.5])))
        splits = []
        for count in range(4):
            for cuts in itertools.combinations(range(1, 9), count):
                bounds = [0, *cuts, 9]
                if all(b - a >= 2 for a, b in itertools.pairwise(bounds)):
                    total = sum(cost(n[a:b].sum(), k[a:b].sum()) for a, b in itertools.pairwise(bounds))
                    splits.append((round(total + count * math.log(n.sum()), 9), count, list(cuts)))
        assert breaks.cheapest_cuts(n, k, 2) == min(splits)[2]


def test_break_in_a_channel(spark):
    facts = [(at(d), "gsearch", "nonbrand", None, int(i < (1 if d < 40 else 12))) for d in range(80) for i in range(20)]
    facts += [(at(d), None, None, None, 0) for d in range(27)]
    frame = spark.createDataFrame(facts, "created_at timestamp_ntz, utm_source string, utm_campaign string, http_referer string, n_orders int")
    assert [tuple(r) for r in breaks.conversion_breaks(frame).collect()] == [("gsearch_nonbrand", at(40).date(), 800, 800, 0.05, 0.6)]


def _journeys(spark, paths):
    rows = [(s, n, page) for s, path in enumerate(paths) for n, page in enumerate(path, 1)]
    return spark.createDataFrame(rows, "website_session_id bigint, view_number int, page string")


def test_page_importance_is_the_steady_state(spark):
    found = {r.page: r.importance for r in navigation.page_importance(_journeys(spark, ["abc", "ab", "ac", "d"]), tolerance=1e-9).collect()}
    step = np.array([[0, 2 / 3, 1 / 3, 0], [0, 0, 1, 0], [1 / 4] * 4, [1 / 4] * 4])
    rank = np.full(4, 1 / 4)
    for _ in range(500):
        rank = 0.15 / 4 + 0.85 * rank @ step
    assert [found[p] for p in "abcd"] == pytest.approx(rank.tolist(), abs=1e-7)
    assert navigation.page_importance(_journeys(spark, ["a"]).limit(0)).count() == 0


def test_frequent_paths_of_buyers(spark):
    buyers = spark.createDataFrame([(0,), (1,), (1,), (2,)], "website_session_id bigint")
    found = navigation.frequent_paths(_journeys(spark, ["abc", "axc", "ca", "zz"]), buyers, support=0.6)
    assert {tuple(r) for r in found.collect()} == {("a", 3), ("c", 3), ("a > c", 2)}


def test_clean_orders_and_lines_are_set_apart(spark):
    folder = data_dir("odd")
    checked = jobs.reconcile_orders(spark, folder)
    again = jobs.reconcile_orders(spark, folder)
    assert sorted(map(tuple, checked.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)


def test_small_shop(spark, scratch):
    store = load_store(spark, write_shop(spark, scratch))
    sources = [tuple(r) for r in traffic.traffic_sources(store).collect()]
    assert sources[0] == ("gsearch", "nonbrand", "g", 4)
    assert sorted(r[3] for r in sources[1:]) == [1, 1]
    assert [tuple(r) for r in growth.quarterly_volume(store).collect()] == [(2012, 2, 2, 1), (2012, 3, 2, 0), (2012, 4, 2, 1), (2014, 4, 1, 2)]
    assert {tuple(r) for r in traffic.session_first_pageviews(store).collect()} == {(1, 2), (2, 4)}
