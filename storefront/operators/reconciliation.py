"""Orders set against their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.operators.products import distinct_lines


def check_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row per order id of either table, with both sides' amounts and the names of all faults.

    ``no_order`` and ``no_lines``: one side is missing. If both exist, ``price`` and ``cogs``: amounts
    differ; ``items``: the number of lines differs; ``primary``: not exactly one line is the primary one, or
    it is of another product than the order says.
    """
    own = orders.distinct().select(
        "order_id", F.col("price_usd").alias("order_usd"), F.col("cogs_usd").alias("order_cogs"), "items_purchased", "primary_product_id", F.lit(True).alias("has_order")
    )
    primary = F.col("is_primary_item") == 1
    lines = distinct_lines(items).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price_usd").cast("decimal(22,2)").alias("lines_usd"),
        F.sum("cogs_usd").cast("decimal(22,2)").alias("lines_cogs"),
        F.count_if(primary).alias("primaries"),
        F.min(F.when(primary, F.col("product_id"))).alias("primary_line"),
    )
    both = F.col("has_order") & F.col("lines").isNotNull()
    tests = {
        "no_order": F.col("has_order").isNull(),
        "no_lines": F.col("lines").isNull(),
        "price": both & (F.col("order_usd") != F.col("lines_usd")),
        "cogs": both & (F.col("order_cogs") != F.col("lines_cogs")),
        "items": both & (F.col("items_purchased") != F.col("lines")),
        "primary": both & ((F.col("primaries") != 1) | (F.col("primary_line") != F.col("primary_product_id"))),
    }
    faults = F.concat_ws(",", *(F.when(test, F.lit(name)) for name, test in tests.items()))
    return own.join(lines, "order_id", "full").select(
        "order_id", "order_usd", "lines_usd", "order_cogs", "lines_cogs", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), faults.alias("faults")
    )


def split_by_faults(rows: DataFrame, checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct rows (orders or lines) of orders without faults, and of all others."""
    rows, faulty = rows.distinct(), checked.where("faults != ''").select("order_id")
    return rows.join(faulty, "order_id", "left_anti").select(*rows.columns), rows.join(faulty, "order_id", "left_semi").select(*rows.columns)
