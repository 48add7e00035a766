"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farebox.session import run_dir


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """The same rows, written once to the shared folder and read from there.

    Later steps then neither repeat the work nor depend on any executor that
    did it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
