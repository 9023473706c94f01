"""Relational tables beside file tables, read in parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str,
              lower_bound: int, upper_bound: int, num_partitions: int,
              properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` with ``num_partitions`` concurrent range queries.

    Spark splits ``[lower_bound, upper_bound)`` of ``partition_column`` into
    equal strides, one query per partition (rows outside the bounds go to the
    first and last partitions, so nothing is lost).  Filters and column
    selections on the result are pushed into the queries.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=props)


def register_jdbc_view(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Make a JDBC table queryable by name beside file tables."""
    df.createOrReplaceTempView(name)
