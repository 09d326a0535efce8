"""Forecasts of monthly series from their whole history: a straight trend and a season.

The least-squares line of each metric over all complete months gives the trend; what each calendar
month lies above or below it on average is the season. The series has one row a month, so it is
stored once and the rest works on a few dozen rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.runtime import ensure_checkpoint_dir


def month_index(yr: str = "yr", months: str = "months") -> F.Column:
    return F.col(yr) * 12 + F.col(months) - 1


def first_open_month(time: str) -> Column:
    """Aggregate: index of the first month without data to its last day, given the rows' times."""
    last = F.max(time)
    return F.year(last) * 12 + F.month(last) - 1 + (F.to_date(last) == F.last_day(last)).cast("int")


def seasonal_forecast(series: DataFrame, metrics: Sequence[str], horizon: int, first: Column) -> DataFrame:
    """Forecast ``metrics`` of a (yr, months, metrics...) series for ``horizon`` months from ``first``.

    All months before ``first`` are fitted. Output: ``yr, months`` and one double column per metric,
    never below 0; no rows if there is no complete month.
    """
    ensure_checkpoint_dir(series.sparkSession)
    fitted = series.withColumns({"_t": month_index(), "_first": first}).where("_t < _first").checkpoint()
    lines = []
    for m in metrics:
        slope = F.coalesce(F.regr_slope(F.col(m).cast("double"), F.col("_t").cast("double")), F.lit(0.0))
        lines += [slope.alias(f"_b_{m}"), (F.avg(F.col(m).cast("double")) - slope * F.avg("_t")).alias(f"_a_{m}")]
    line = fitted.agg(F.max("_first").alias("_first"), *lines).where("_first is not null")
    fit = line.select(F.struct("*")).scalar()
    trend = lambda m: fit[f"_a_{m}"] + fit[f"_b_{m}"] * F.col("_t")
    seasons = fitted.groupBy("months").agg(*[F.avg(F.col(m) - trend(m)).alias(f"_s_{m}") for m in metrics])
    steps = line.select(F.explode(F.sequence(F.col("_first"), F.col("_first") + horizon - 1)).alias("_t"))
    dated = steps.withColumns({"yr": F.floor(F.col("_t") / 12).cast("int"), "months": (F.col("_t") % 12 + 1).cast("int")})
    return dated.join(seasons, "months", "left").select(
        "yr", "months", *[F.greatest(trend(m) + F.coalesce(f"_s_{m}", F.lit(0.0)), F.lit(0.0)).alias(m) for m in metrics]
    ).orderBy("yr", "months")
