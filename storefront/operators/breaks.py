"""Days on which a channel's conversion changed for good."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.functions.segments import marketing_channels

RESULT = "channel string, break_day date, sessions_before bigint, sessions_after bigint, conv_rate_before double, conv_rate_after double"


def _plog(k: np.ndarray, n: np.ndarray) -> np.ndarray:
    """k ln(k / n), 0 for k = 0."""
    return k * np.log(np.where(k > 0, k, 1) / np.where(k > 0, n, 1))


def cheapest_cuts(sessions: np.ndarray, buyers: np.ndarray, least_days: int) -> list[int]:
    """First days of all periods but the first, in the split of a series with the smallest total cost.

    A period costs what its sessions tell against a constant conversion rate, and each break costs the logarithm
    of all sessions. Of equal splits the one with fewest breaks wins, then the earliest.
    """
    n, k = (np.append(0, np.cumsum(x)).astype(float) for x in (sessions, buyers))
    days, penalty = len(sessions), np.log(max(n[-1], 1))
    cost, cuts = np.full(days + 1, np.inf), [[] for _ in range(days + 1)]
    for end in range(least_days, days + 1):
        starts = np.append(0, np.arange(least_days, end - least_days + 1))
        size, bought = n[end] - n[starts], k[end] - k[starts]
        total = np.where(starts > 0, cost[starts] + penalty, 0) - _plog(bought, size) - _plog(size - bought, size)
        close = starts[total <= total.min() + 1e-9]
        cuts[end] = min((cuts[s] + [int(s)] if s else [] for s in close), key=lambda c: (len(c), c))
        cost[end] = total.min()
    return cuts[days]


def conversion_breaks(facts: DataFrame, least_days: int = 28) -> DataFrame:
    """Each day from which a channel converts at another rate, with the rates of the periods on either side.

    ``facts`` has a row for each session with its number of orders. A session counts in every channel whose test
    it passes. Sessions are counted by channel and day first; one task then splits a channel's days,
    of which there are a few hundred a year. Periods last ``least_days`` days with sessions at least.
    """
    channels = F.array_compact(F.array(*(F.when(test, F.lit(name)) for name, test in marketing_channels().items())))
    daily = (
        facts.select(F.explode(channels).alias("channel"), F.to_date("created_at").alias("day"), (F.col("n_orders") > 0).alias("bought"))
        .groupBy("channel", "day")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_if("bought").alias("buyers"))
    )

    def split(days: pa.Table) -> pa.Table:
        days = days.sort_by("day")
        sessions, buyers = days["sessions"].to_numpy(), days["buyers"].to_numpy()
        cuts = cheapest_cuts(sessions, buyers, least_days) if len(days) >= least_days else []
        bounds = [0, *cuts, len(days)]
        n = [int(sessions[a:b].sum()) for a, b in zip(bounds, bounds[1:])]
        rate = [int(buyers[a:b].sum()) / m for a, b, m in zip(bounds, bounds[1:], n)]
        columns = [days["channel"].take(cuts), days["day"].take(cuts), n[:-1], n[1:], rate[:-1], rate[1:]] if cuts else [[]] * 6
        kinds = [pa.string(), pa.date32(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        names = [c.split()[0] for c in RESULT.split(", ")]
        return pa.table([c if isinstance(c, pa.ChunkedArray) else pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)

    return daily.groupBy("channel").applyInArrow(split, RESULT)
