"""A seven-session shop, made up for the tests, that reaches the reports' corner cases."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from storefront.sources.schemas import TABLES


def _t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


# id, created_at, source, campaign, referrer, device, [(view id, url, seconds after start)]
SESSIONS = [
    (1, "2012-06-19 00:00:00", "gsearch", "nonbrand", "g", "desktop", [(1, "/home", 0), (2, "/lander-1", 30), (3, "/products", 60)]),
    (2, "2012-06-30 23:59:00", "gsearch", "nonbrand", "g", "mobile",
     [(4, "/lander-1", 0), (5, "/products", 30), (6, "/products", 90), (7, "/cart", 120)]),
    (3, "2012-07-28 00:00:00", "gsearch", "nonbrand", "g", "desktop", []),
    (4, "2012-07-28 00:00:01", "gsearch", "nonbrand", "g", "mobile", [(8, "/lander-1", 0)]),
    (5, "2012-10-28 10:00:00", None, "brand", "g", "desktop", [(9, "/billing-2", 0), (10, "/billing-2", 30)]),
    (6, "2012-10-29 10:00:00", None, None, None, "mobile", [(11, "/billing", 0)]),
    (7, "2014-12-06 10:00:00", "social", "pilot", "s", "tablet", []),
]

# product id -> (price, cost)
PRICES = {1: (Decimal("50.00"), Decimal("20.00")), 2: (Decimal("60.00"), Decimal("25.00"))}

# order id, session, created_at, primary product, add-on products
ORDERS = [
    (1, 2, "2012-07-01 00:05:00", 1, []),
    (2, 5, "2012-10-28 10:05:00", 1, []),
    (3, 7, "2014-12-06 10:05:00", 1, [2, 2]),
    (4, 7, "2014-12-06 10:30:00", 1, []),
]


def write_shop(spark: SparkSession, folder: str) -> str:
    sessions, views, orders, items = [], [], [], []
    for sid, at, src, camp, ref, dev, pvs in SESSIONS:
        start = _t(at)
        sessions.append((sid, start, sid, 0, src, camp, dev, ref))
        for vid, url, secs in pvs:
            views.append((vid, start + dt.timedelta(seconds=secs), sid, url))
    item_id = 0
    for oid, sid, at, primary, addons in ORDERS:
        lines = [(primary, 1)] + [(p, 0) for p in addons]
        price = sum(PRICES[p][0] for p, _ in lines)
        cost = sum(PRICES[p][1] for p, _ in lines)
        orders.append((oid, _t(at), sid, sid, primary, len(lines), price, cost))
        for p, is_primary in lines:
            item_id += 1
            items.append((item_id, _t(at), oid, p, is_primary, PRICES[p][0], PRICES[p][1]))
    products = [(1, _t("2012-03-19 08:00:00"), "fuzzy"), (2, _t("2013-01-10 09:00:00"), "bear")]
    data = {
        "website_sessions": sessions,
        "website_pageviews": views,
        "store_orders": orders,
        "order_items": items,
        "products": products,
    }
    for name, rows in data.items():
        spark.createDataFrame(rows, TABLES[name][0]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
