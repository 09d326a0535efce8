"""Removal-effect attribution of orders to marketing channels over visitors' journeys.

An order's journey is every session of its visitor up to the one that ordered. Removing a channel
breaks every journey that touched it, so the channel's removal effect is the share of orders whose
journey contains it; orders are then credited in proportion to the removal effects. Visitors fold
to the first use of each channel, at most one row a channel, so no journey is ever collected in
one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.functions import segments as seg


def channel_label() -> Column:
    """One marketing channel per session, first matching rule wins."""
    return (
        F.when(seg.campaign_is("brand"), "brand")
        .when(seg.paid("gsearch", "nonbrand"), "gsearch_nonbrand")
        .when(seg.paid("bsearch", "nonbrand"), "bsearch_nonbrand")
        .when(seg.source_is("social"), "social")
        .when(seg.organic(), "organic_search")
        .when(seg.direct(), "direct_type_in")
        .otherwise("other_paid")
    )


def removal_attribution(facts: DataFrame) -> DataFrame:
    """Per channel: visitors who used it, those who ordered after that, these orders, effect, credit.

    ``facts`` has one row per session with ``user_id``, ``created_at``, attribution columns and
    ``n_orders``.
    """
    labelled = facts.select("user_id", "created_at", channel_label().alias("channel"), "n_orders")
    used = labelled.groupBy("user_id", "channel").agg(F.min("created_at").alias("first_at"), F.sum("n_orders").alias("own_orders"))
    bought = labelled.where("n_orders > 0").select("user_id", F.col("created_at").alias("bought_at"), F.col("n_orders").alias("bought"))
    reached = used.join(bought, "user_id", "left").groupBy("user_id", "channel").agg(
        F.max("own_orders").alias("own_orders"),
        F.coalesce(F.sum(F.when(F.col("first_at") <= F.col("bought_at"), F.col("bought"))), F.lit(0)).alias("orders"),
    )
    per_channel = reached.groupBy("channel").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.count_if(F.col("orders") > 0).alias("converting_journeys"),
        F.sum("orders").alias("orders_touched"),
        F.sum("own_orders").alias("own_orders"),
    )
    all_channels = Window.partitionBy()  # a handful of rows
    total = F.sum("own_orders").over(all_channels)
    return per_channel.select(
        "channel",
        "journeys",
        "converting_journeys",
        "orders_touched",
        seg.ratio(F.col("orders_touched"), total).alias("removal_effect"),
        (seg.ratio(F.col("orders_touched"), F.sum("orders_touched").over(all_channels)) * total).alias("attributed_orders"),
    ).orderBy(F.desc("attributed_orders"), "channel")
