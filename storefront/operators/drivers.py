"""What moved conversion from one quarter to the next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.functions.segments import marketing_channels


def conversion_change_drivers(facts: DataFrame) -> DataFrame:
    """Per quarter and channel, its part in the change of overall conversion since the last quarter with sessions.

    ``rate_effect`` is what the channel changed by converting better or worse, ``mix_effect`` what it changed by
    growing or shrinking against the others; all effects of a quarter add up to the whole change. A
    session counts in the first channel whose test it passes, or in ``other``. ``facts`` has a row for
    each session with its number of orders.
    """
    tests = list(marketing_channels().items())
    channel = reduce(lambda rest, test: F.when(test[1], test[0]).otherwise(rest), reversed(tests), F.lit("other"))
    counts = facts.groupBy(F.year("created_at").alias("yr"), F.quarter("created_at").alias("quarter"), channel.alias("channel")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_orders").alias("k")
    )
    # from here on there are a few rows a quarter
    number = F.dense_rank().over(Window.orderBy("yr", "quarter")).alias("number")
    quarters = counts.select("*", number)
    names = quarters.select("number", "yr", "quarter").distinct()
    now = quarters.select("number", "channel", F.col("n").alias("n1"), F.col("k").alias("k1"))
    last = quarters.select((F.col("number") + 1).alias("number"), "channel", F.col("n").alias("n0"), F.col("k").alias("k0"))
    sides = now.unionByName(last, allowMissingColumns=True).groupBy("number", "channel").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n0", "k0", "n1", "k1")))
    whole = Window.partitionBy("number")
    total = {c: F.sum(c).over(whole) for c in ("n0", "k0", "n1", "k1")}
    share = {i: F.try_divide(F.col(f"n{i}"), total[f"n{i}"]) for i in (0, 1)}
    own = {i: F.try_divide(F.col(f"k{i}"), F.col(f"n{i}")) for i in (0, 1)}
    rate = {0: F.coalesce(own[0], own[1]), 1: F.coalesce(own[1], own[0])}
    overall = {i: F.try_divide(total[f"k{i}"], total[f"n{i}"]) for i in (0, 1)}
    # shares are null where a quarter has nothing to compare with, or is yet to come
    effects = sides.select(
        "number",
        "channel",
        F.col("n1").alias("sessions"),
        F.col("k1").alias("orders"),
        ((rate[1] - rate[0]) * (share[0] + share[1]) / 2).alias("rate_effect"),
        ((share[1] - share[0]) * (rate[0] + rate[1] - overall[0] - overall[1]) / 2).alias("mix_effect"),
    )
    return effects.where("rate_effect is not null").join(names, "number").select("yr", "quarter", "channel", "sessions", "orders", "rate_effect", "mix_effect")
