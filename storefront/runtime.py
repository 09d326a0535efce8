"""Session-level settings the jobs read: the shared working folder and run folders."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the whole cluster, taken from ``spark.checkpoint.dir``.

    Jobs cut lineage and write their tables below it. A local session without the setting
    gets a fresh folder of its own; a cluster session without it is an error, because a
    machine-local folder is not visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="storefront-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, below the shared folder."""
    return f"{shared_dir(spark)}/storefront/{job}/run-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str, location: str) -> str:
    """The folder of ``job`` over the tables at ``location``, the same in every run, so that it can resume."""
    where = hashlib.sha256(location.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/storefront/{job}/{where}"
