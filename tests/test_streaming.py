"""Streaming jobs over folders that receive files: restarts, late rows, resent rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from storefront import jobs
from storefront.plans import sql
from storefront.sources import versioned
from storefront.sources.schemas import ORDERS, PAGEVIEWS, SESSIONS
from storefront.streaming import jobs as streams
from tests.compare import duckdb_result, rows_of, same_rows
from tests.conftest import data_dir

D = dt.datetime


def _drop(spark, folder, name, rows, schema):
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def _files(spark, folder):
    # Streams list files, not the folders Spark writes; move each part file up one level.
    for sub in sorted(os.listdir(folder)):
        path = os.path.join(folder, sub)
        if os.path.isdir(path):
            for f in os.listdir(path):
                if f.endswith(".parquet"):
                    os.rename(os.path.join(path, f), os.path.join(folder, f"{sub}-{f}"))


def test_pageview_ingest_survives_restart(spark, scratch):
    src = os.path.join(scratch, "in")
    # Made-up page views; the second file resends view 2 and brings a late view 4.
    _drop(spark, scratch + "/stage", "a", [(1, D(2013, 5, 1), 7, "/home"), (2, D(2013, 5, 1, 0, 1), 7, "/products")], PAGEVIEWS)
    _files(spark, scratch + "/stage")
    os.rename(scratch + "/stage", src)
    out, ck = scratch + "/table", scratch + "/ck"
    first = streams.ingest_pageviews(spark, src, out, ck, files_per_batch=1)
    assert sorted(r[0] for r in first.collect()) == [1, 2]
    _drop(spark, scratch + "/stage2", "b", [(2, D(2013, 5, 1, 0, 1), 7, "/products"), (4, D(2012, 1, 1), 8, "/HOME ")], PAGEVIEWS)
    _files(spark, scratch + "/stage2")
    for f in os.listdir(scratch + "/stage2"):
        if f.endswith(".parquet"):
            os.rename(os.path.join(scratch + "/stage2", f), os.path.join(src, f))
    second = streams.ingest_pageviews(spark, src, out, ck, files_per_batch=1)
    got = sorted(tuple(r) for r in second.collect())
    assert [r[0] for r in got] == [1, 2, 4]
    assert got[2][3] == "/HOME "
    again = streams.ingest_pageviews(spark, src, out, ck, files_per_batch=1)
    assert again.count() == 3


def _two_batches(spark, scratch, schema, first, second):
    src = os.path.join(scratch, "in")
    for i, rows in enumerate((first, second)):
        stage = f"{scratch}/stage{i}"
        _drop(spark, stage, f"part{i}", rows, schema)
        _files(spark, stage)
        os.makedirs(src, exist_ok=True)
        for f in sorted(os.listdir(stage)):
            if f.endswith(".parquet"):
                os.rename(os.path.join(stage, f), os.path.join(src, f"{i}-{f}"))
    return src


def _session(sid, at, source):
    return (sid, at, sid, 0, source, None, "desktop", None)


def test_daily_sessions_count_late_rows_in_their_day(spark, scratch):
    src = _two_batches(
        spark,
        scratch,
        SESSIONS,
        [_session(1, D(2013, 5, 1, 9), "gsearch"), _session(2, D(2013, 5, 2, 9), None)],
        [_session(3, D(2013, 5, 1, 23), "gsearch"), _session(1, D(2013, 5, 1, 9), "gsearch")],
    )
    out = streams.daily_source_sessions(spark, src, scratch + "/t", scratch + "/ck", files_per_batch=1)
    assert sorted(tuple(r) for r in out.collect()) == [
        (dt.date(2013, 5, 1), "gsearch", 2),
        (dt.date(2013, 5, 2), None, 1),
    ]


def _order(oid, sid, at, price):
    from decimal import Decimal

    return (oid, at, sid, sid, 1, 1, Decimal(price), Decimal("1.00"))


def test_hourly_revenue_counts_resent_orders_once(spark, scratch):
    src = _two_batches(
        spark,
        scratch,
        ORDERS,
        [_order(1, 1, D(2013, 5, 1, 9, 10), "10.00"), _order(2, 2, D(2013, 5, 1, 9, 50), "5.00")],
        [_order(1, 1, D(2013, 5, 1, 9, 10), "10.00"), _order(3, 3, D(2013, 5, 1, 8, 59), "2.50")],
    )
    out = streams.hourly_revenue(spark, src, scratch + "/t", scratch + "/ck", files_per_batch=1)
    got = sorted((r["window_start"], r["orders"], float(r["revenue"])) for r in out.collect())
    assert got == [(D(2013, 5, 1, 8), 1, 2.5), (D(2013, 5, 1, 9), 2, 15.0)]


def test_daily_page_views_counts_views_and_sessions(spark, scratch):
    src = _two_batches(
        spark,
        scratch,
        PAGEVIEWS,
        [(1, D(2013, 5, 1, 9), 7, "/home"), (2, D(2013, 5, 1, 9, 5), 7, "/home")],
        [(2, D(2013, 5, 1, 9, 5), 7, "/home"), (3, D(2013, 5, 1, 7), 8, "/home")],
    )
    out = streams.daily_page_views(spark, src, scratch + "/t", scratch + "/ck", files_per_batch=1)
    assert [tuple(r) for r in out.collect()] == [(dt.date(2013, 5, 1), "/home", 3, 2)]


def test_session_order_match_across_batches(spark, scratch):
    sessions = _two_batches(
        spark,
        scratch + "/s",
        SESSIONS,
        [_session(1, D(2013, 5, 1, 9), "gsearch")],
        [_session(2, D(2013, 5, 3, 9), "gsearch"), _session(3, D(2013, 5, 1, 0), None)],
    )
    orders = _two_batches(
        spark,
        scratch + "/o",
        ORDERS,
        [_order(10, 1, D(2013, 5, 1, 9, 30, 59), "1.00"), _order(11, 3, D(2013, 5, 2, 0, 0, 1), "1.00")],
        [_order(12, 2, D(2013, 5, 3, 9), "1.00"), _order(10, 1, D(2013, 5, 1, 9, 30, 59), "1.00")],
    )
    out = streams.session_order_match(spark, sessions, orders, scratch + "/t", scratch + "/ck", files_per_batch=1)
    got = sorted((r["website_session_id"], r["order_id"], r["minutes_to_order"]) for r in out.collect())
    assert got == [(1, 10, 30), (2, 12, 0)]


def test_session_order_match_finds_partners_years_later(spark, scratch):
    sessions = _two_batches(
        spark, scratch + "/s", SESSIONS, [_session(1, D(2015, 3, 1), None)], [_session(2, D(2012, 4, 1, 23), None)]
    )
    orders = _two_batches(
        spark,
        scratch + "/o",
        ORDERS,
        [_order(20, 2, D(2012, 4, 2, 1), "1.00"), _order(10, 1, D(2015, 3, 1, 1), "1.00")],
        [_order(21, 2, D(2012, 4, 1, 23, 5), "1.00"), _order(22, 2, D(2012, 4, 2, 23, 0, 1), "1.00")],
    )
    for _ in range(2):  # the second run has nothing new to do
        out = streams.session_order_match(spark, sessions, orders, scratch + "/t", scratch + "/ck", files_per_batch=1)
        assert sorted((r["website_session_id"], r["order_id"]) for r in out.collect()) == [(1, 10), (2, 20), (2, 21)]


def test_split_tables_give_all_pairs_across_restarts(spark, scratch):
    source = data_dir("odd")
    for table in ("website_sessions", "store_orders"):
        rows = spark.read.parquet(f"{source}/{table}.parquet").coalesce(1).withColumn("n", F.monotonically_increasing_id())
        part = F.floor(F.col("n") * 4 / rows.count())
        for i in range(4):
            rows.where(part == i).drop("n").coalesce(1).write.parquet(f"{scratch}/stage/{table}/{i}")
        os.makedirs(f"{scratch}/{table}.parquet")
    for parts in ((0, 1), (2, 3)):
        for table in ("website_sessions", "store_orders"):
            for i in parts:
                folder = f"{scratch}/stage/{table}/{i}"
                (name,) = [f for f in os.listdir(folder) if f.endswith(".parquet")]
                os.rename(f"{folder}/{name}", f"{scratch}/{table}.parquet/{i}.parquet")
        out = streams.session_order_match(
            spark, f"{scratch}/website_sessions.parquet", f"{scratch}/store_orders.parquet", scratch + "/t", scratch + "/ck", files_per_batch=1
        )
    want = duckdb_result(source, sql.statement("stream_session_order_match"))
    assert same_rows([tuple(r) for r in out.collect()], rows_of(want)) is None


def test_registered_job_picks_up_new_files_and_keeps_the_rest(spark, scratch):
    folder = f"{scratch}/store_orders.parquet"
    os.makedirs(folder)
    for i, rows in enumerate(([_order(1, 1, D(2013, 5, 1), "10.00")], [_order(2, 2, D(2013, 5, 1), "20.00")])):
        _drop(spark, f"{scratch}/stage{i}", "part", rows, ORDERS)
        _files(spark, f"{scratch}/stage{i}")
        (name,) = [f for f in os.listdir(f"{scratch}/stage{i}") if f.endswith(".parquet")]
        os.rename(f"{scratch}/stage{i}/{name}", f"{folder}/{i}.parquet")
        for job in (jobs.upsert_orders, jobs.ingest_orders):
            assert sorted(r.order_id for r in job(spark, scratch).collect()) == list(range(1, i + 2))
            assert job(spark, scratch).count() == i + 1


def test_upsert_keeps_the_newest_file_of_a_batch(spark, scratch):
    old, new = [_order(1, 1, D(2013, 5, 1), "10.00")], [_order(1, 1, D(2013, 5, 1), "25.00")]
    src = _two_batches(spark, scratch, ORDERS, old, new + [_order(i, i, D(2013, 5, 1), "1.00") for i in range(2, 5000)])
    for i, f in enumerate(sorted(f for f in os.listdir(src) if f.endswith(".parquet"))):
        os.utime(os.path.join(src, f), (1_600_000_000 + i, 1_600_000_000 + i))
    out = streams.upsert_orders(spark, src, scratch + "/t", scratch + "/ck")
    assert [float(r.price_usd) for r in out.where("order_id = 1").collect()] == [25.0]


def test_upsert_replaces_and_replays_safely(spark, scratch):
    src = _two_batches(
        spark,
        scratch,
        ORDERS,
        [_order(1, 1, D(2013, 5, 1), "10.00"), _order(2, 2, D(2013, 5, 1), "20.00")],
        [_order(2, 2, D(2013, 5, 1), "25.00"), _order(3, 3, D(2013, 5, 2), "30.00")],
    )
    base, ck = scratch + "/t", scratch + "/ck"
    out = streams.upsert_orders(spark, src, base, ck, files_per_batch=1)
    got = sorted((r["order_id"], float(r["price_usd"])) for r in out.collect())
    assert got == [(1, 10.0), (2, 25.0), (3, 30.0)]
    first_batch = spark.read.schema(ORDERS).parquet(os.path.join(src, sorted(os.listdir(src))[0]))
    assert versioned.write_version(first_batch, base, 0) is False
    restarted = streams.upsert_orders(spark, src, base, ck, files_per_batch=1)
    assert sorted((r["order_id"], float(r["price_usd"])) for r in restarted.collect()) == got


def test_merged_versions_give_the_same_tables(spark, scratch, monkeypatch):
    monkeypatch.setattr(versioned, "MERGE_EVERY", 2)
    orders = [_order(i, i, D(2013, 5, 1 + i % 3, 9, i), f"{i}.00") for i in range(1, 7)]
    orders += [_order(1, 1, D(2013, 5, 2, 9, 1), "99.00")]
    src = f"{scratch}/in"
    os.makedirs(src)
    for i, row in enumerate(orders):
        _drop(spark, f"{scratch}/stage{i}", "part", [row], ORDERS)
        _files(spark, f"{scratch}/stage{i}")
        (name,) = [f for f in os.listdir(f"{scratch}/stage{i}") if f.endswith(".parquet")]
        os.rename(f"{scratch}/stage{i}/{name}", f"{src}/{i}.parquet")
        os.utime(f"{src}/{i}.parquet", (1_600_000_000 + i, 1_600_000_000 + i))
    table = streams.upsert_orders(spark, src, f"{scratch}/upserts", f"{scratch}/ck1", files_per_batch=1)
    assert {r.order_id: int(r.price_usd) for r in table.collect()} == {1: 99, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6}
    assert sum(name.endswith(".merged") for name in os.listdir(f"{scratch}/upserts")) == 3
    hours = streams.hourly_revenue(spark, src, f"{scratch}/hours", f"{scratch}/ck2", files_per_batch=1)
    assert sorted((r.window_start.day, r.orders, int(r.revenue)) for r in hours.collect()) == [(1, 2, 9), (2, 3, 104), (3, 2, 7)]
