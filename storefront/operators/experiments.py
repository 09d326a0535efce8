"""A/B page tests: exposure boundaries, arm outcomes, lift, significance and value.

Results that the analysis needs as a number (the test's first view id, the last control
session) stay one-row DataFrames and enter later filters as scalar subqueries, so the
whole analysis is one lazy plan and no value is retyped by hand.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.functions.segments import ratio


def first_exposure(pageviews: DataFrame, url: str) -> DataFrame:
    """One row: ``first_pageview_id``, the lowest view id of exactly ``url`` (NULL if none)."""
    return pageviews.where(F.col("pageview_url") == url).agg(
        F.min("website_pageview_id").alias("first_pageview_id")
    )


def last_exposure(cohort: DataFrame, viewers: DataFrame) -> DataFrame:
    """One row: ``last_session_id``, the highest cohort session id found among ``viewers``."""
    return cohort.join(viewers, "website_session_id", "left_semi").agg(
        F.max("website_session_id").alias("last_session_id")
    )


def collapse(frames: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row built from one-row frames: output name -> (frame, its column).

    The frames are stacked with ``unionByName`` and folded by one global aggregate, so
    combining them needs no cartesian product.
    """
    names = list(frames)
    parts = []
    for name, (frame, col) in frames.items():
        parts.append(
            frame.select(*[F.col(col).alias(n) if n == name else F.lit(None).alias(n) for n in names])
        )
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.agg(*[F.max(n).alias(n) for n in names])


def arm_value(key: str, arm: str, value: str) -> Column:
    """Aggregate picking ``value`` of the row whose ``key`` equals ``arm`` (NULL if absent)."""
    return F.max(F.when(F.col(key) == arm, F.col(value)))


@F.pandas_udf(T.DoubleType())
def normal_two_sided_p(z: pd.Series) -> pd.Series:
    """P(|Z| >= |z|) for a standard normal Z."""
    return z.map(lambda v: None if v is None or pd.isna(v) else math.erfc(abs(v) / math.sqrt(2.0)))


def two_proportion_test(n_c: Column, k_c: Column, n_v: Column, k_v: Column) -> dict[str, Column]:
    """Pooled two-proportion z-test of variant against control, as named columns."""
    p_c = ratio(k_c, n_c)
    p_v = ratio(k_v, n_v)
    lift = p_v - p_c
    pooled = ratio(k_c + k_v, n_c + n_v)
    se = F.sqrt(pooled * (F.lit(1.0) - pooled) * (ratio(F.lit(1), n_c) + ratio(F.lit(1), n_v)))
    z = F.try_divide(lift, se)
    return {"control_cvr": p_c, "variant_cvr": p_v, "lift": lift, "z": z}
