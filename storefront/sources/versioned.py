"""Tables kept as immutable versions in one folder, for writes that must be repeatable.

Each version, a whole table or one batch of its rows, is written to ``<base>/v=<number>.<tag>``; it
counts once Spark's commit has left ``_SUCCESS`` in it. Writing version ``n`` again after
a crash or a replay is skipped when a complete version ``n`` exists, so applying the same
micro-batch twice leaves the table unchanged, and nothing is ever deleted. Batches that pile up are
merged from time to time into one version, ``v=<number>.<tag>.merged``, which stands for all up to its number.
The folder may live on any Hadoop file system.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Batches after which a table's versions are merged.
MERGE_EVERY = 32

_VERSION = re.compile(r"v=(\d+)\.\w+(\.merged)?$")


def _folders(spark: SparkSession, base: str) -> list[tuple[int, bool, str]]:
    """(number, merged, path) of all version folders, complete or not, from one listing."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().toString() for status in fs.listStatus(path)] if fs.exists(path) else []
    found = ((_VERSION.search(name), name) for name in names)
    return [(int(m[1]), bool(m[2]), name) for m, name in found if m]


def _is_complete(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def _newest(spark: SparkSession, base: str, merged: bool = False, upto: int | None = None) -> tuple[int, str] | None:
    """The complete version with the highest number."""
    ranked = sorted(((n, p) for n, m, p in _folders(spark, base) if m == merged and (upto is None or n <= upto)), reverse=True)
    return next(((n, p) for n, p in ranked if _is_complete(spark, p)), None)


def latest(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """The newest complete version, or an empty table."""
    newest = _newest(spark, base)
    return spark.read.schema(schema).parquet(newest[1]) if newest else spark.createDataFrame([], schema)


def write_version(df: DataFrame, base: str, number: int, partition_by: tuple[str, ...] = ()) -> bool:
    """Write ``df`` as version ``number`` unless a complete one exists; True if written."""
    spark = df.sparkSession
    if any(n == number and not merged and _is_complete(spark, p) for n, merged, p in _folders(spark, base)):
        return False
    df.write.partitionBy(*partition_by).parquet(f"{base}/v={number:012d}.{uuid.uuid4().hex[:8]}")
    return True


def publish(df: DataFrame, base: str) -> DataFrame:
    """Write ``df`` as the newest version and read it back; earlier ones stay until it is complete."""
    newest = _newest(df.sparkSession, base)
    write_version(df, base, newest[0] + 1 if newest else 0)
    return latest(df.sparkSession, base, df.schema)


def read_versions(spark: SparkSession, base: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
    """All complete versions (up to ``upto`` if given) together, with their folder's name as column ``v``.

    For tables whose versions each hold one batch of rows. ``schema`` includes the columns that
    the versions are partitioned by.
    """
    start = _newest(spark, base, merged=True, upto=upto)
    later = [(n, p) for n, merged, p in _folders(spark, base) if not merged and (upto is None or n <= upto) and (start is None or n > start[0])]
    folders = [p for _, p in later if _is_complete(spark, p)] + ([start[1]] if start else [])
    whole = T.StructType([*schema.fields, T.StructField("v", T.StringType())])
    if not folders:
        return spark.createDataFrame([], whole)
    return spark.read.schema(whole).option("basePath", base).parquet(*folders)


def merge_versions(
    spark: SparkSession,
    base: str,
    schema: T.StructType,
    number: int,
    fold: Callable[[DataFrame], DataFrame],
    partition_by: tuple[str, ...] = (),
) -> None:
    """After every ``MERGE_EVERY`` batches, write ``fold`` of all versions up to ``number`` as one.

    ``fold`` gets the rows with their ``v`` and drops what newer versions have replaced. Old folders
    stay, so readers that began before are not disturbed.
    """
    before = _newest(spark, base, merged=True, upto=number)
    if (number + 1) % MERGE_EVERY or (before and before[0] == number):
        return
    rows = fold(read_versions(spark, base, schema, upto=number)).select(*schema.names)
    rows.write.partitionBy(*partition_by).parquet(f"{base}/v={number:012d}.{uuid.uuid4().hex[:8]}.merged")


def of_version(number: int) -> F.Column:
    """Tells the rows that batch ``number`` brought."""
    return F.col("v").startswith(f"{number:012d}.") & ~F.col("v").endswith(".merged")
