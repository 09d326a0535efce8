"""Clean ingest: schema checks, quarantine of bad and conflicting rows, repeatable output."""

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from storefront.sources.ingest import ingest_table, split_rows
from storefront.sources.schemas import SESSIONS
from storefront.sources.store import SchemaMismatch

T0 = dt.datetime(2013, 1, 1, 12, 0)

# Made-up session rows: a resent copy, a conflicting key, missing key and time, an empty referrer.
ROWS = [
    (1, T0, 10, 0, "gsearch", "nonbrand", "desktop", "https://g"),
    (1, T0, 10, 0, "gsearch", "nonbrand", "desktop", "https://g"),
    (2, T0, 20, 0, "gsearch", "nonbrand", "desktop", None),
    (2, T0, 20, 0, "gsearch", "Nonbrand", "desktop", None),
    (None, T0, 30, 0, None, None, "mobile", None),
    (4, None, 40, 0, None, None, "mobile", None),
    (5, T0, 50, 1, None, None, "tablet", ""),
    (6, T0, 60, 0, "bsearch", None, "desktop", "https://b"),
]


def _write(spark, folder, rows, schema):
    path = os.path.join(folder, "website_sessions.parquet")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)
    return path


def test_clean_rows_and_quarantine(spark, scratch):
    src = _write(spark, scratch, ROWS, SESSIONS)
    result = ingest_table(spark, src, "website_sessions", scratch + "/out", scratch + "/quarantine")
    clean = sorted(tuple(r) for r in result.clean.collect())
    assert [r[0] for r in clean] == [1, 5, 6]
    assert clean[1][7] == ""
    reasons = sorted(((r["website_session_id"] or 0), r["reason"]) for r in result.quarantine.collect())
    assert reasons == [(0, "null key or time"), (2, "conflicting rows"), (2, "conflicting rows"), (4, "null key or time")]
    assert result.clean.columns == [f.name for f in SESSIONS.fields]


def test_quarantine_keeps_every_copy(spark, scratch):
    # made-up rows: a key without time in one row, and conflicting in the others, one of them sent three times
    other = (*ROWS[0][:2], 11, *ROWS[0][3:])
    rows = [ROWS[0], other, other, other, (1, None, *ROWS[0][2:]), ROWS[6], ROWS[6], ROWS[4], ROWS[4]]
    result = ingest_table(spark, _write(spark, scratch, rows, SESSIONS), "website_sessions", scratch + "/o", scratch + "/q")
    assert [tuple(r) for r in result.clean.collect()] == [ROWS[6]]
    got = sorted((r["website_session_id"] or 0, r["user_id"], r["reason"]) for r in result.quarantine.collect())
    missing, conflict = "null key or time", "conflicting rows"
    assert got == [(0, 30, missing), (0, 30, missing), (1, 10, conflict), (1, 10, missing), *[(1, 11, conflict)] * 3]


def test_distinct_rows_are_worked_out_once(spark, scratch):
    raw = spark.read.parquet(_write(spark, scratch, ROWS, SESSIONS))
    with split_rows(raw, "website_session_id", "created_at") as tables:
        plans = [table._jdf.queryExecution() for table in tables]
        leaves = [plan.optimizedPlan().collectLeaves() for plan in plans]
        names = [[found.apply(i).nodeName().split()[0] for i in range(found.size())] for found in leaves]
        assert names == [["InMemoryRelation", "InMemoryRelation"], ["LogicalRelation", "InMemoryRelation"]]
        assert all("BroadcastHashJoin" in plan.executedPlan().toString() for plan in plans)


def test_rerun_leaves_same_table(spark, scratch):
    src = _write(spark, scratch, ROWS, SESSIONS)
    first = sorted(tuple(r) for r in ingest_table(spark, src, "website_sessions", scratch + "/o", scratch + "/q").clean.collect())
    second = sorted(tuple(r) for r in ingest_table(spark, src, "website_sessions", scratch + "/o", scratch + "/q").clean.collect())
    assert first == second


def test_missing_column_fails(spark, scratch):
    schema = T.StructType([f for f in SESSIONS.fields if f.name != "device_type"])
    src = _write(spark, scratch, [tuple(v for i, v in enumerate(ROWS[0]) if i != 6)], schema)
    with pytest.raises(SchemaMismatch, match="device_type"):
        ingest_table(spark, src, "website_sessions", scratch + "/o", scratch + "/q")


def test_unreadable_type_fails(spark, scratch):
    schema = T.StructType(
        [T.StructField("website_session_id", T.StringType())] + [f for f in SESSIONS.fields[1:]]
    )
    src = _write(spark, scratch, [("one",) + ROWS[0][1:]], schema)
    with pytest.raises(SchemaMismatch, match="website_session_id"):
        ingest_table(spark, src, "website_sessions", scratch + "/o", scratch + "/q")


def test_narrower_integer_is_widened(spark, scratch):
    schema = T.StructType(
        [T.StructField("website_session_id", T.IntegerType())] + [f for f in SESSIONS.fields[1:]]
    )
    src = _write(spark, scratch, [ROWS[0]], schema)
    out = ingest_table(spark, src, "website_sessions", scratch + "/o", scratch + "/q").clean
    assert out.schema["website_session_id"].dataType == T.LongType()
