"""Read a shop table as a stream of parquet files, in the order the files arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from storefront.sources.schemas import TABLES


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_table(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream table ``table`` from ``path``: a folder that receives files, or one file.

    The declared schema is imposed, as file streams require. A single file is read
    through a glob of itself, because the file source watches folders.
    """
    reader = spark.readStream.schema(TABLES[table][0])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def run_batches(rows: DataFrame, checkpoint: str, work: Callable[[DataFrame, int], None]) -> None:
    """Pass all that has arrived to ``work``, batch by batch; ``work`` gets a batch again if it didn't finish."""
    run_to_end(rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(work).trigger(availableNow=True).start())


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
