"""Bootstrap confidence intervals computed as grouped aggregates.

Each resampling unit gets, per replicate, a Poisson(1) weight drawn from a hash of its id,
the replicate number and a seed (the Poisson bootstrap). Replicates are generated with
``explode`` and folded by one aggregation per (replicate, arm), so the work spreads over
the cluster like any grouped sum and the result is reproducible.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def poisson_thresholds(k_max: int = 12) -> list[float]:
    """Cumulative probabilities P(X <= k), k = 0..k_max, of a Poisson(1) variable."""
    out, term, total = [], math.exp(-1.0), 0.0
    for k in range(k_max + 1):
        total += term
        out.append(total)
        term /= k + 1
    return out


def poisson_weight(unit: Column, replicate: Column, seed: int) -> Column:
    """Deterministic Poisson(1) draw for (unit, replicate)."""
    bits = F.xxhash64(unit, replicate, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    u = bits.cast("double") / F.lit(float(1 << 53))
    return sum((F.when(u > F.lit(c), 1).otherwise(0) for c in poisson_thresholds()), F.lit(0))


def bootstrap_mean_difference(
    units: DataFrame,
    control: str,
    variant: str,
    replicates: int = 400,
    confidence: float = 0.95,
    seed: int = 17,
) -> DataFrame:
    """Interval for mean(value | variant) - mean(value | control).

    ``units`` has ``unit, arm, value``; a unit in both arms gets the same weight in each.
    One row: ``lift, ci_lower, ci_upper, replicates, confidence``.
    """
    arms = units.where(F.col("arm").isin(control, variant))
    point = arms.groupBy().agg(
        (
            F.avg(F.when(F.col("arm") == variant, F.col("value")))
            - F.avg(F.when(F.col("arm") == control, F.col("value")))
        ).alias("lift")
    )
    draws = arms.select(
        "arm", "value", "unit", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("b")
    ).withColumn("w", poisson_weight(F.col("unit"), F.col("b"), seed))

    def mean_in(arm: str) -> Column:
        hit = F.col("arm") == arm
        return F.try_divide(
            F.sum(F.when(hit, F.col("w") * F.col("value"))), F.sum(F.when(hit, F.col("w"))).cast("double")
        )

    per_rep = draws.groupBy("b").agg((mean_in(variant) - mean_in(control)).alias("d"))
    alpha = (1.0 - confidence) / 2.0
    bounds = per_rep.where(F.col("d").isNotNull()).agg(
        F.percentile(F.col("d"), F.array(F.lit(alpha), F.lit(1.0 - alpha))).alias("q")
    )
    return point.select(
        "lift",
        bounds.select(F.col("q")[0]).scalar().alias("ci_lower"),
        bounds.select(F.col("q")[1]).scalar().alias("ci_upper"),
        F.lit(replicates).alias("replicates"),
        F.lit(confidence).alias("confidence"),
    )
