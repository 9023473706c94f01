"""A growing Parquet landing folder read as one table."""

from __future__ import annotations

from pyspark.sql import SparkSession


def count_landing(spark: SparkSession, folder: str) -> int:
    """Rows in the landing folder now.

    The folder is listed afresh on every call (no cached file index), so
    files that landed since the last call are counted.  Counting reads only
    Parquet metadata-sized work: no column is selected.
    """
    return spark.read.parquet(folder).count()
