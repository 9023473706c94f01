"""The same table operations for catalogs with a table format (Iceberg).

Where the session has such a catalog, these statements do natively what
``VersionedTable`` does over plain Parquet folders.  They are SQL builders
plus a thin runner; this repository has no such catalog, so only the text
is tested here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def create_if_missing_sql(table: str, columns: list[tuple[str, str]], using: str = "iceberg") -> str:
    cols = ", ".join(f"{n} {t}" for n, t in columns)
    return f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING {using}"


def replace_as_select_sql(table: str, query: str, using: str = "iceberg") -> str:
    return f"CREATE OR REPLACE TABLE {table} USING {using} AS {query}"


def add_column_sql(table: str, name: str, type_: str) -> str:
    return f"ALTER TABLE {table} ADD COLUMN {name} {type_}"


def rename_column_sql(table: str, old: str, new: str) -> str:
    return f"ALTER TABLE {table} RENAME COLUMN {old} TO {new}"


def update_sql(table: str, assignments: dict[str, str], where: str) -> str:
    sets = ", ".join(f"{k} = {v}" for k, v in assignments.items())
    return f"UPDATE {table} SET {sets} WHERE {where}"


def snapshots_sql(table: str) -> str:
    return (f"SELECT snapshot_id, parent_id, committed_at, operation, "
            f"CAST(summary['added-records'] AS BIGINT) AS added_records, "
            f"CAST(summary['total-records'] AS BIGINT) AS total_records FROM {table}.snapshots")


def history_sql(table: str) -> str:
    return (f"SELECT made_current_at, CAST(snapshot_id AS STRING) AS snapshot, "
            f"CAST(parent_id AS STRING) AS parent, is_current_ancestor FROM {table}.history")


def time_travel_sql(table: str, snapshot_id: int) -> str:
    return f"SELECT * FROM {table} VERSION AS OF {int(snapshot_id)}"


@dataclass
class CatalogTable:
    """Runs the statements above against a catalog table name."""
    spark: SparkSession
    name: str
    using: str = "iceberg"

    def create_if_missing(self, columns: list[tuple[str, str]]) -> None:
        self.spark.sql(create_if_missing_sql(self.name, columns, self.using))

    def append(self, df: DataFrame) -> None:
        df.writeTo(self.name).append()

    def replace(self, df: DataFrame) -> None:
        df.writeTo(self.name).using(self.using).createOrReplace()

    def add_column(self, name: str, type_: str) -> None:
        self.spark.sql(add_column_sql(self.name, name, type_))

    def rename_column(self, old: str, new: str) -> None:
        self.spark.sql(rename_column_sql(self.name, old, new))

    def update(self, assignments: dict[str, str], where: str) -> None:
        self.spark.sql(update_sql(self.name, assignments, where))

    def read(self, snapshot_id: int | None = None) -> DataFrame:
        if snapshot_id is None:
            return self.spark.table(self.name)
        return self.spark.sql(time_travel_sql(self.name, snapshot_id))

    def snapshots(self) -> DataFrame:
        return self.spark.sql(snapshots_sql(self.name))

    def history(self) -> DataFrame:
        return self.spark.sql(history_sql(self.name))
