"""Typed loading, SQL views of the store, and the long form of product sales."""

from pyspark.sql import functions as F

from storefront.operators.products import product_sales, product_sales_long
from storefront.sources.schemas import TABLES
from storefront.sources.store import load_store
from tests.conftest import data_dir


def test_tables_load_in_declared_types(spark):
    store = load_store(spark, data_dir("sf0.001"))
    for name, df in store.tables().items():
        assert df.schema.simpleString() == TABLES[name][0].simpleString()


def test_views_answer_sql(spark):
    store = load_store(spark, data_dir("sf0.001"))
    store.register_views(prefix="shop_")
    n = spark.sql("SELECT COUNT(*) FROM shop_store_orders").first()[0]
    assert n == store.orders.count()


def test_long_form_matches_wide_form(spark):
    store = load_store(spark, data_dir("odd"))
    wide = {(r.yr, r.months): r for r in product_sales(store.items, "month", {1: "p1", 2: "p2"}).collect()}
    long_rows = product_sales_long(store.items, "month").where(F.col("product_id").isin(1, 2)).collect()
    assert long_rows
    for r in long_rows:
        w = wide[(r.yr, r.months)]
        assert getattr(w, f"p{r.product_id}_rev") == r.revenue
        assert getattr(w, f"p{r.product_id}_marg") == r.margin
