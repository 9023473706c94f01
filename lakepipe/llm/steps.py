"""Tables that a job writes between its steps, removed once its result is written.

Writing a step cuts the plan: a lost executor costs that step only.  Each write
also frees its shuffle files at once, so a job of many steps needs disk for the largest
of them, not for all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakepipe.session import work_dir
from lakepipe.storage import remove_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Steps:
    """The written tables of one run of a job."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables: list[tuple[str, DataFrame]] = []

    def write(self, frame: DataFrame, name: str) -> DataFrame:
        """``frame`` as written to a new folder and read back."""
        path = work_dir(self._spark, name)
        before = self._spark.conf.get(FREE_SHUFFLES, "false")
        self._spark.conf.set(FREE_SHUFFLES, "true")
        try:
            frame.write.parquet(path)
        finally:
            self._spark.conf.set(FREE_SHUFFLES, before)
        table = self._spark.read.parquet(path)
        self._tables.append((path, table))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that this run wrote and needs no more."""
        for path, table in list(self._tables):
            if any(table is unneeded for unneeded in tables):
                remove_dir(self._spark, path)
                self._tables.remove((path, table))

    def finish(self, frame: DataFrame, name: str) -> DataFrame:
        """Write the job's result, then remove the tables of all earlier steps."""
        earlier = [table for _, table in self._tables]
        result = self.write(frame, name)
        self.drop(*earlier)
        self._tables.clear()
        return result
