"""Table inventory and the key facts the reports rely on."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count`` (every stored row counts)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """One row: key values that occur in more than one row."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("violations"))
    )


def dangling(child: DataFrame, child_key: str, ref: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row: distinct ``child_key`` values whose ``ref`` has no match in ``parent``.

    Children are first reduced to distinct (key, reference) pairs and then counted per
    reference, so a reference shared by millions of rows is folded before the anti join.
    """
    per_ref = (
        child.select(child_key, ref)
        .where(F.col(child_key).isNotNull())
        .distinct()
        .groupBy(ref)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    parents = parent.select(F.col(parent_key).alias(ref)).where(F.col(ref).isNotNull()).distinct()
    return per_ref.join(parents, ref, "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")
    )


def labelled(checks: Mapping[str, DataFrame]) -> DataFrame:
    """Stack one-row ``violations`` frames into ``check_name, violations``."""
    parts = [df.select(F.lit(name).alias("check_name"), "violations") for name, df in checks.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
