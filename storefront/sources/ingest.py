"""Clean ingest of a raw extract: check the schema, quarantine bad rows, drop resent copies.

Copies fold into one row by a distinct over all columns, on the map side first. Keys that still
have several rows conflict, and all their rows go to quarantine, as do rows without key or
time. Every run publishes whole new versions of both tables: running the job again on the same
input leaves the same rows, and a crash leaves the tables of the run before.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.sources.schemas import TABLES
from storefront.sources.store import conform
from storefront.sources.versioned import publish


@dataclass(frozen=True)
class IngestResult:
    clean: DataFrame
    quarantine: DataFrame


@contextmanager
def split_rows(raw: DataFrame, key: str, time_col: str) -> Iterator[tuple[DataFrame, DataFrame]]:
    """(clean rows, quarantined rows with a ``reason`` column) of a conformed extract.

    Both follow from the distinct rows and the conflicting keys, which are worked out once and kept on
    disk until the block ends. As the keys are complete before they are joined, Spark knows how many
    there are: few go to the rows, and only many make it shuffle the rows again. Spark does not merge
    small partitions of rows that it keeps, so clean rows get at most as many as the extract has.
    """
    incomplete = F.col(key).isNull() | F.col(time_col).isNull()
    rows = raw.where(~incomplete).distinct().persist(StorageLevel.DISK_ONLY)
    conflicting = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key).persist(StorageLevel.DISK_ONLY)
    try:
        conflicting.count()
        clean = rows.join(conflicting, key, "left_anti").select(*raw.columns).coalesce(raw.rdd.getNumPartitions())
        reason = F.when(incomplete, "null key or time").when(F.col("conflicts"), "conflicting rows")
        marked = raw.join(conflicting.withColumn("conflicts", F.lit(True)), key, "left").select(*raw.columns, reason.alias("reason"))
        yield clean, marked.where(F.col("reason").isNotNull())
    finally:
        conflicting.unpersist()
        rows.unpersist()


def ingest_table(
    spark: SparkSession,
    source: str,
    table: str,
    out_path: str,
    quarantine_path: str,
) -> IngestResult:
    """Ingest extract ``source`` (parquet) of shop table ``table``.

    Raises :class:`~storefront.sources.store.SchemaMismatch` when a declared column is
    missing or stored in a type that cannot be read as declared.
    """
    schema, key, time_col = TABLES[table]
    raw = conform(spark.read.parquet(source), schema, table)
    with split_rows(raw, key, time_col) as (clean, quarantine):
        return IngestResult(publish(clean, out_path), publish(quarantine, quarantine_path))
