"""Compare a Spark result with a DuckDB result of the same SQL over the same parquet tables."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

from tests.conftest import SHOP_TABLES


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in SHOP_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, Decimal):
        return float(v)
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(v, (str, bytes)) and pd.isna(v) is True) else v) for v in rec))
    return out


def _key(row):
    return tuple((v is not None, str(type(v).__name__), v if not isinstance(v, float) else round(v, 6)) for v in row)


def same_rows(got: list[tuple], want: list[tuple], ordered: bool = False, rel: float = 1e-9) -> str | None:
    """None when equal (floats within ``rel``), else a description of the first difference."""
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        if len(g) != len(w):
            return f"row {i}: width {len(g)} != {len(w)}"
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    if a is not b:
                        return f"row {i}: {g} != {w}"
                elif not math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12):
                    return f"row {i}: {g} != {w}"
            elif a != b:
                return f"row {i}: {g} != {w}"
    return None
