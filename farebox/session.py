"""Session settings and shared locations used by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC times and adaptive query execution, which
# coalesces small shuffle partitions and splits skewed ones at run time. Java
# never compiles methods of over 8000 bytes; the many conversions of a trip give
# longer ones, which run several times slower than what Spark uses beyond the limit.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the job settings to a running session and return it."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output (``spark.checkpoint.dir``).

    Raises if the session names none: streaming state and written tables must
    live where every executor and a restarted driver can reach them.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/farebox/{job}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of one Parquet table of a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
