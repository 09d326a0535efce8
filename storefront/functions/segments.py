"""Named predicates and period keys.

Channels are independent tests, not one label: a session may match several channels or
none, and every report keeps that. Strings are compared exactly as stored, so spelling
variants and empty strings are not folded into the canonical values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def at(value: str) -> Column:
    """A shop-local timestamp literal; a bare date means its midnight."""
    return F.lit(value).cast("timestamp_ntz")


def before(col: str, value: str | None) -> Column:
    return F.lit(True) if value is None else F.col(col) < at(value)


def between(col: str, start: str, end: str) -> Column:
    """Closed range: ``end`` given as a date includes only its first instant."""
    return F.col(col).between(at(start), at(end))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Quotient as a double; NULL when the denominator is 0 or either side is NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def source_is(source: str) -> Column:
    return F.col("utm_source") == source


def campaign_is(campaign: str) -> Column:
    return F.col("utm_campaign") == campaign


def paid(source: str, campaign: str) -> Column:
    return source_is(source) & campaign_is(campaign)


def direct() -> Column:
    """Typed-in traffic: no paid source and no referrer (an empty referrer is organic)."""
    return F.col("utm_source").isNull() & F.col("http_referer").isNull()


def organic() -> Column:
    return F.col("utm_source").isNull() & F.col("http_referer").isNotNull()


def traffic_channels() -> dict[str, Column]:
    """The four channels of the monthly traffic report."""
    return {
        "gsearch": source_is("gsearch"),
        "bsearch": source_is("bsearch"),
        "direct": direct(),
        "organic": organic(),
    }


def marketing_channels() -> dict[str, Column]:
    """The five channels of the growth reports; ``brand`` is any source's brand campaign."""
    return {
        "gsearch_nonbrand": paid("gsearch", "nonbrand"),
        "bsearch_nonbrand": paid("bsearch", "nonbrand"),
        "brand": campaign_is("brand"),
        "organic": organic(),
        "direct_type_in": direct(),
    }


GRAINS: Mapping[str, tuple[str, ...]] = {
    "month": ("yr", "months"),
    "quarter": ("yr", "quarter"),
}


def period_columns(grain: str, time_col: str = "created_at") -> list[Column]:
    """Calendar keys of ``time_col``: (yr, months) or (yr, quarter)."""
    t = F.col(time_col)
    if grain == "month":
        return [F.year(t).alias("yr"), F.month(t).alias("months")]
    if grain == "quarter":
        return [F.year(t).alias("yr"), F.quarter(t).alias("quarter")]
    raise ValueError(f"unknown grain {grain!r}; use 'month' or 'quarter'")
