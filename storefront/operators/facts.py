"""One row per session with its orders totalled: the base of every trend report.

Orders are first reduced to one row per session (distinct orders, revenue summed once per
order), so the join to sessions is one-to-one and every later measure is a plain count or
sum: no distinct aggregate, no ``Expand``, and no fan-out when a session has many orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SESSION_COLUMNS = (
    "website_session_id",
    "created_at",
    "utm_source",
    "utm_campaign",
    "http_referer",
    "device_type",
)


def order_totals(orders: DataFrame) -> DataFrame:
    """Per session: ``n_orders`` distinct orders and ``revenue`` over those orders.

    Resent orders are identical rows, so keeping one row per (session, order) is exact.
    Both steps are partial aggregates: copies of one order fold on the map side, and the
    first shuffle is keyed by (session, order), so a session with a huge number of orders
    is spread over many tasks before its totals are combined.
    """
    per_order = orders.groupBy("website_session_id", "order_id").agg(F.max("price_usd").alias("price_usd"))
    return per_order.groupBy("website_session_id").agg(
        F.count("order_id").alias("n_orders"),
        F.sum("price_usd").alias("revenue"),
    )


def session_facts(sessions: DataFrame, orders: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Sessions left-joined to their order totals.

    ``n_orders`` is 0 and ``revenue`` NULL for sessions without orders; orders of sessions
    that are not in ``sessions`` drop out. Filters on session columns placed after this
    operator are pushed below the join by Catalyst.
    """
    cols = list(SESSION_COLUMNS) + [c for c in extra if c not in SESSION_COLUMNS]
    return (
        sessions.select(*cols)
        .join(order_totals(orders), "website_session_id", "left")
        .withColumn("n_orders", F.coalesce(F.col("n_orders"), F.lit(0).cast("bigint")))
    )
