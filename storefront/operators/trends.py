"""Period and segment reports over session facts.

A report is a grouping (calendar period or attribute columns) plus named measures. Every
measure is an ordinary aggregate over one-row-per-session facts, so Spark aggregates
partially before the shuffle and the exchange carries one row per group and task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.functions.segments import GRAINS, period_columns, ratio


def sessions_in(pred: Column | None = None) -> Column:
    return F.count(F.lit(1)) if pred is None else F.count_if(pred)


def orders_in(pred: Column | None = None) -> Column:
    n = F.col("n_orders")
    return F.sum(n) if pred is None else F.sum(F.when(pred, n).otherwise(F.lit(0).cast("bigint")))


def revenue_in(pred: Column | None = None) -> Column:
    """Sum of order revenue; NULL when no session in the group ordered."""
    r = F.col("revenue")
    total = F.sum(r) if pred is None else F.sum(F.when(pred, r))
    return total.cast("decimal(22,2)")


def grouped(
    facts: DataFrame,
    keys: list[Column] | list[str],
    measures: Mapping[str, Column],
    derived: Mapping[str, Column] | None = None,
    order: bool = True,
) -> DataFrame:
    """Group ``facts`` by ``keys``, compute ``measures``, then ``derived`` columns over them."""
    agg = facts.groupBy(*keys).agg(*[m.alias(name) for name, m in measures.items()])
    key_names = agg.columns[: len(keys)]
    out = agg.select(*key_names, *measures.keys(), *[c.alias(n) for n, c in (derived or {}).items()])
    return out.orderBy(*key_names) if order else out


def period_report(
    facts: DataFrame,
    grain: str,
    measures: Mapping[str, Column],
    derived: Mapping[str, Column] | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """One row per calendar period with at least one fact row, sorted by period."""
    keys = period_columns(grain)
    out = grouped(facts, keys, measures, derived)
    if columns is not None:
        out = out.select(*GRAINS[grain], *columns)
    return out


def channel_measures(channels: Mapping[str, Column], orders_fmt: str | None, sessions_fmt: str | None):
    """Per-channel session and order counts named by the given formats."""
    measures: dict[str, Column] = {}
    for name, pred in channels.items():
        if sessions_fmt:
            measures[sessions_fmt.format(name)] = sessions_in(pred)
        if orders_fmt:
            measures[orders_fmt.format(name)] = orders_in(pred)
    return measures


def channel_rates(channels: Mapping[str, Column], rate_fmt: str, grain: str, facts: DataFrame) -> DataFrame:
    """Per period, each channel's orders over its sessions; NULL when it had no session."""
    measures = channel_measures(channels, "_o_{}", "_s_{}")
    derived = {
        rate_fmt.format(name): ratio(F.col(f"_o_{name}"), F.col(f"_s_{name}")) for name in channels
    }
    return period_report(facts, grain, measures, derived, columns=list(derived))

