"""Reports without a fixed output, checked by their laws or against brute-force versions."""

import dataclasses
import math

import duckdb
import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from storefront import jobs
from storefront.operators import propensity
from storefront.operators.attribution import channel_label
from storefront.operators.facts import session_facts
from storefront.operators.propensity import session_features
from storefront.plans import audience, modeling, reports, sql, traffic
from storefront.sources.store import load_store
from tests.compare import duckdb_result, rows_of, same_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def store(spark):
    return load_store(spark, data_dir("sf0.01"))


def test_transitions_across_small_buckets_match_sql(spark):
    folder = data_dir("odd")
    got = audience.page_transition_counts(load_store(spark, folder), bucket_size=7)
    want = duckdb_result(folder, sql.statement("page_transition_counts"))
    assert same_rows([tuple(r) for r in got.collect()], rows_of(want)) is None


def test_approx_visitors_within_five_percent(spark, store):
    got = {(r.yr, r.months): r for r in audience.approx_monthly_visitors(store).collect()}
    exact = (
        store.sessions.groupBy(F.year("created_at").alias("yr"), F.month("created_at").alias("months"))
        .agg(F.count_distinct("user_id").alias("v"), F.count("*").alias("s"))
        .collect()
    )
    assert len(exact) == len(got)
    for r in exact:
        row = got[(r.yr, r.months)]
        assert row.sessions == r.s
        assert abs(row.visitors - r.v) <= 0.05 * r.v


def test_quantiles_have_near_target_rank(spark):
    folder = data_dir("sf0.01")
    got = audience.approx_order_value_quantiles(load_store(spark, folder)).collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW o AS SELECT DISTINCT * FROM read_parquet('{folder}/store_orders.parquet')")
    for r in got:
        prices = [
            float(p)
            for (p,) in con.execute(
                f"SELECT price_usd FROM o WHERE year(created_at) = {r.yr} AND quarter(created_at) = {r.quarter} ORDER BY 1"
            ).fetchall()
        ]
        assert r.orders == len(prices)
        for value, q in ((r.median_order_value, 0.5), (r.p90_order_value, 0.9)):
            target = math.ceil(q * len(prices))
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * len(prices), 0)


def test_significance_matches_direct_formula(spark, store):
    (row,) = traffic.landing_test_significance(store).collect()
    arms = {r.landing_page: r for r in traffic.landing_page_conversion(store).collect()}
    c, v = arms["/home"], arms["/lander-1"]
    pc, pv = c.count_of_orders / c.count_of_sessions, v.count_of_orders / v.count_of_sessions
    p = (c.count_of_orders + v.count_of_orders) / (c.count_of_sessions + v.count_of_sessions)
    z = (pv - pc) / math.sqrt(p * (1 - p) * (1 / c.count_of_sessions + 1 / v.count_of_sessions))
    assert row.z == pytest.approx(z, rel=1e-12)
    assert row.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-12)


def test_propensity_ranks_and_calibrates(spark, store):
    scores = modeling.conversion_propensity_model(store)
    labels = session_features(store.sessions, store.pageviews, store.orders).select("website_session_id", "label")
    later = store.sessions.where(F.col("created_at") >= F.lit("2014-09-01").cast("timestamp_ntz")).count()
    joined = scores.join(labels, "website_session_id")
    assert scores.count() == later
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    assert auc > 0.55
    mean_score, rate = joined.agg(F.avg("score"), F.avg("label")).first()
    assert abs(mean_score - rate) <= 0.25 * rate
    assert joined.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_fit_ends_because_it_converged(spark, store):
    features = session_features(store.sessions, store.pageviews, store.orders)
    classifier = propensity.fit(features, "2014-09-01", max_iter=500).stages[-1]
    assert classifier.summary.totalIterations < 500


def test_scoring_works_after_an_observed_write(spark, store, scratch):
    written = reports.run_reports(store, {"products": lambda shop: shop.products}, scratch)
    assert written.collect() == [("products", store.products.count())]
    low, high = modeling.conversion_propensity_model(store).agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= low <= high <= 1.0


def test_forecast_is_trend_plus_season_of_all_complete_months(spark, store):
    got = modeling.monthly_revenue_forecast(store, horizon=3).collect()
    facts = session_facts(store.sessions, store.orders)
    monthly = (
        facts.groupBy(F.year("created_at").alias("yr"), F.month("created_at").alias("m"))
        .agg(F.count("*").alias("s"))
        .orderBy("yr", "m")
        .collect()
    )
    t = np.array([r.yr * 12 + r.m - 1 for r in monthly[:-1]], dtype=float)  # the last month is not complete
    y = np.array([r.s for r in monthly[:-1]], dtype=float)
    slope, intercept = np.polyfit(t, y, 1)
    rest = y - intercept - slope * t
    first = monthly[-1].yr * 12 + monthly[-1].m - 1
    for k, r in enumerate(got):
        assert r.yr * 12 + r.months - 1 == first + k
        season = rest[t % 12 == (first + k) % 12].mean()
        assert r.sessions == pytest.approx(max(intercept + slope * (first + k) + season, 0.0), rel=1e-6)


def test_forecast_begins_after_a_complete_month(spark, store):
    whole = dataclasses.replace(store, sessions=store.sessions.where("created_at < timestamp_ntz '2015-03-01'"))
    first = modeling.monthly_revenue_forecast(whole, horizon=1).first()
    assert (first.yr, first.months) == (2015, 3)


def test_attribution_matches_brute_force(spark, store):
    got = {r.channel: r for r in modeling.channel_removal_attribution(store).collect()}
    facts = session_facts(store.sessions, store.orders, extra=("user_id",)).select(
        "user_id", "created_at", "n_orders", channel_label().alias("channel")
    ).collect()
    journeys = {}
    for r in facts:
        journeys.setdefault(r.user_id, []).append(r)
    touched = dict.fromkeys({r.channel for r in facts}, 0)
    for sessions in journeys.values():
        for order in (r for r in sessions if r.n_orders):
            for channel in {r.channel for r in sessions if r.created_at <= order.created_at}:
                touched[channel] += order.n_orders
    total = sum(r.n_orders for r in facts)
    assert {c: r.orders_touched for c, r in got.items()} == touched
    for c, n in touched.items():
        assert got[c].attributed_orders == pytest.approx(total * n / sum(touched.values()), rel=1e-9)


def test_interval_counts_buyers_without_a_session_row(spark, store):
    shown = traffic.billing_views(store).join(store.orders, "website_session_id", "left_semi").first().website_session_id
    less = dataclasses.replace(store, sessions=store.sessions.where(F.col("website_session_id") != shown))
    lift = modeling.billing_lift_interval(less, replicates=10).first().lift
    assert lift == pytest.approx(traffic.billing_experiment_value(less).first().lift, rel=1e-9)


def test_bootstrap_interval_brackets_the_lift(spark, store):
    (row,) = modeling.billing_lift_interval(store, replicates=200).collect()
    (value,) = traffic.billing_experiment_value(store).collect()
    arms = {r.billing_version: r for r in traffic.billing_revenue_per_session(store).collect()}
    assert row.lift == pytest.approx(
        (arms["/billing-2"].revenue_per_billing_seen or 0) - (arms["/billing"].revenue_per_billing_seen or 0), rel=1e-9
    )
    assert value.lift == pytest.approx(row.lift, rel=1e-9)
    assert row.ci_lower <= row.lift <= row.ci_upper
    again = modeling.billing_lift_interval(store, replicates=200).collect()[0]
    assert (again.ci_lower, again.ci_upper) == (row.ci_lower, row.ci_upper)


def test_every_job_reads_the_given_tables(spark):
    assert jobs.table_inventory(spark, data_dir("sf0.001")).count() == 5
