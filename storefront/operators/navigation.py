"""What the paths of visitors through the site tell about its pages."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.runtime import ensure_checkpoint_dir


def page_importance(journeys: DataFrame, damping: float = 0.85, tolerance: float = 1e-5, max_rounds: int = 200) -> DataFrame:
    """(page, views, importance): the share of time that an endless visitor would spend on each page.

    The visitor follows real steps from page to page as often as visitors did, and begins a new journey at
    a random page with probability 1 - ``damping``, or where no journey goes on (PageRank). Steps are counted
    by pair of pages first; each round then spreads the shares along those counts until no
    page changes by more than ``tolerance``. ``journeys`` has a row for each view with website_session_id,
    view_number and page.
    """
    ensure_checkpoint_dir(journeys.sparkSession)
    after = journeys.select("website_session_id", (F.col("view_number") - 1).alias("view_number"), F.col("page").alias("next"))
    steps = journeys.join(after, ["website_session_id", "view_number"]).groupBy("page", "next").agg(F.count(F.lit(1)).alias("n"))
    leaving = steps.groupBy("page").agg(F.sum("n").alias("all"))
    edges = steps.join(leaving, "page").select("page", "next", (F.col("n") / F.col("all")).alias("part")).checkpoint()
    views = journeys.groupBy("page").agg(F.count(F.lit(1)).alias("views")).join(leaving.select("page", F.lit(True).alias("goes_on")), "page", "left").checkpoint()
    pages = views.count()
    ranks = views.withColumn("importance", F.lit(1 / max(pages, 1)))
    for _ in range(max_rounds):
        moved = ranks.join(edges, "page").groupBy("next").agg(F.sum(F.col("importance") * F.col("part")).alias("gained")).withColumnRenamed("next", "page")
        stuck = ranks.where("goes_on is null").agg(F.coalesce(F.sum("importance"), F.lit(0.0))).first()[0]
        base = (1 - damping + damping * stuck) / max(pages, 1)
        value = base + damping * F.coalesce("gained", F.lit(0.0))
        ranks = ranks.withColumnRenamed("importance", "before").join(moved, "page", "left").select("page", "views", "goes_on", value.alias("importance"), F.abs(value - F.col("before")).alias("change")).checkpoint()
        if (ranks.agg(F.max("change")).first()[0] or 0) <= tolerance:
            break
    return ranks.select("page", "views", "importance")


def frequent_paths(journeys: DataFrame, buyers: DataFrame, support: float = 0.05, longest: int = 6) -> DataFrame:
    """(path, sessions): sequences of pages that at least a share ``support`` of buying sessions went through, in this order.

    Other pages may lie between them. ``buyers`` has the website_session_id of each session that led to an order. Paths
    hold ``longest`` pages at most. Crawlers must be left out of ``journeys`` before, so each sequence is short.
    """
    order = F.sort_array(F.collect_list(F.struct("view_number", "page")))
    sequences = journeys.join(buyers.select("website_session_id").distinct(), "website_session_id", "left_semi").groupBy("website_session_id").agg(
        F.transform(order, lambda v: F.array(v["page"])).alias("sequence")
    )
    found = PrefixSpan(minSupport=support, maxPatternLength=longest).findFrequentSequentialPatterns(sequences)
    return found.select(F.array_join(F.flatten("sequence"), " > ").alias("path"), F.col("freq").alias("sessions"))
