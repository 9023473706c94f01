"""Catalog work: external tables over existing files and discovery of a
folder of tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepipe import storage


def declare_external_table(spark: SparkSession, name: str, path: str, schema: str,
                           source: str = "parquet") -> DataFrame:
    """Declare ``name`` over existing files with a fixed schema; read through it.

    The table is external: dropping it leaves the files.  A previous
    declaration under the same name is replaced; a managed table, whose files
    a drop would delete, is refused.  The name is qualified
    with the current database, so a temporary view of the same name does
    not shadow it.
    """
    qualified = _qualified(spark, name)
    _forget_external(spark, qualified)
    spark.sql(f"CREATE TABLE {qualified} ({schema}) USING {source} OPTIONS (path '{path}')")
    return spark.table(qualified)


def _forget_external(spark: SparkSession, qualified: str) -> None:
    """Drop an external table's declaration; raise for a managed table."""
    if not spark.catalog.tableExists(qualified):
        return
    details = {r["col_name"]: r["data_type"] for r in
               spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()}
    if details.get("Type") != "EXTERNAL":
        raise ValueError(f"{qualified} exists and is not an external table")
    spark.sql(f"DROP TABLE {qualified}")


def _qualified(spark: SparkSession, name: str) -> str:
    if "." in name:
        return name
    return f"`{spark.catalog.currentDatabase()}`.`{name}`"


def drop_declaration(spark: SparkSession, name: str) -> None:
    """Forget the table; its files stay where they are."""
    _forget_external(spark, _qualified(spark, name))


def holds_parquet(spark: SparkSession, folder: str) -> bool:
    return any(n.endswith(".parquet") for n in storage.list_names(spark, folder))


def discover_tables(spark: SparkSession, root: str, schema: str, location: str) -> list[str]:
    """Register one table per subfolder of ``root`` in ``schema``.

    Subfolder names become table names; folders without Parquet files are
    not tables.  Tables read their footer schema.  ``location`` is where the
    schema itself is recorded (no data goes there).
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION '{location}'")
    names = []
    for sub in storage.list_names(spark, root, dirs_only=True):
        folder = f"{root.rstrip('/')}/{sub}"
        if not holds_parquet(spark, folder):
            continue
        _forget_external(spark, f"{schema}.`{sub}`")
        spark.sql(f"CREATE TABLE {schema}.`{sub}` USING parquet LOCATION '{folder}'")
        names.append(sub)
    return names


def table_counts(spark: SparkSession, schema: str) -> DataFrame:
    """``(table_name, row_count)`` for every table ``SHOW TABLES`` lists in ``schema``.

    All counts run as one job: a union of per-table aggregates.
    """
    tables = [r["tableName"] for r in spark.sql(f"SHOW TABLES IN {schema}").collect()
              if not r["isTemporary"]]
    if not tables:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    counts = [spark.table(f"{schema}.`{t}`").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in tables]
    return reduce(DataFrame.unionByName, counts)
