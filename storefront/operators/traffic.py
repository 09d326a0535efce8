"""Traffic breakdowns over session attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def breakdown(sessions: DataFrame, dims: Sequence[str], where: Column | None = None) -> DataFrame:
    """Sessions per combination of ``dims``, largest first, ties by the keys (NULL first).

    NULL is a group value of its own. Session ids are unique, so a row count is the
    distinct-session count and aggregates partially before the shuffle.
    """
    rows = sessions if where is None else sessions.where(where)
    return (
        rows.groupBy(*dims)
        .agg(F.count(F.lit(1)).alias("sessions"))
        .orderBy(F.desc("sessions"), *[F.asc_nulls_first(d) for d in dims])
    )


def combinations(df: DataFrame, dims: Sequence[str], where: Column | None = None) -> DataFrame:
    """Distinct value combinations of ``dims``, values exactly as stored."""
    rows = df if where is None else df.where(where)
    return rows.select(*dims).distinct()
