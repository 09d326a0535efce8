"""Conversion funnels: per-session step flags, step counts and step-to-step rates.

A funnel records presence, not order: a flag is 1 when the session viewed the step's page
at all. Page views are folded to one row of flags per session before they meet the
sessions, so the join is one-to-one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.functions.segments import ratio


def step_flags(sessions: DataFrame, pageviews: DataFrame, steps: Mapping[str, str]) -> DataFrame:
    """One row per session of ``sessions`` with a 0/1 column per step (name -> URL).

    Sessions without any matching view get all zeros.
    """
    urls = sorted(set(steps.values()))
    flags = (
        pageviews.where(F.col("pageview_url").isin(urls))
        .groupBy("website_session_id")
        .agg(*[F.max(F.when(F.col("pageview_url") == u, 1).otherwise(0)).alias(n) for n, u in steps.items()])
    )
    joined = sessions.select("website_session_id").join(flags, "website_session_id", "left")
    return joined.select(
        "website_session_id", *[F.coalesce(F.col(n), F.lit(0)).cast("int").alias(n) for n in steps]
    )


def segment_of(rules: Sequence[tuple[str, str]], fallback: str) -> Column:
    """First matching label: ``rules`` are (flag column, label) pairs tried in order."""
    expr = None
    for flag, label in rules:
        expr = F.when(F.col(flag) == 1, label) if expr is None else expr.when(F.col(flag) == 1, label)
    return expr.otherwise(fallback) if expr is not None else F.lit(fallback)


def step_counts(flags: DataFrame, segment: Column, counts: Mapping[str, str], with_total: bool = False) -> DataFrame:
    """Per segment, sessions whose flag is 1 for each step (output name -> flag column)."""
    measures = [F.sum(F.col(flag)).cast("bigint").alias(name) for name, flag in counts.items()]
    if with_total:
        measures.append(F.count(F.lit(1)).alias("_sessions"))
    return flags.groupBy(segment.alias("segment")).agg(*measures)


def step_rates(counts: DataFrame, chain: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rates ``name = numerator / denominator`` over step counts; 0 denominators give NULL."""
    return counts.select("segment", *[ratio(F.col(num), F.col(den)).alias(name) for name, num, den in chain])
