"""Lists of SQL statements, run one after another like a page of a SQL editor."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NullType

from lakepipe.session import work_dir

REPORT = "statement int, state string, columns array<string>, row_count bigint, error string"


@dataclass
class Worksheet:
    """What became of each statement, and where the complete rows of the finished ones are."""
    report: DataFrame
    folder: str

    def rows(self, statement: int) -> DataFrame:
        """All rows of a finished statement, under its own column names (which may repeat)."""
        columns = self.report.where(f"statement = {statement} AND state = 'FINISHED'").first()["columns"]
        stored = self.report.sparkSession.read.parquet(f"{self.folder}/{statement}")
        return stored.drop("_").toDF(*columns)


def run_worksheet(spark: SparkSession, statements: list[str], schema: str, catalog: str | None = None) -> Worksheet:
    """Run ``statements`` in order, with ``schema`` (and ``catalog``) as their default.

    They run in a session of their own: tables are shared, but the caller's default schema and temporary
    views are neither seen nor changed, and an unqualified name means the default schema only.  Complete
    results are written to the work folder.  A statement that fails gets its message, and the next one runs.
    """
    folder = work_dir(spark, "worksheet")
    own = spark.newSession()
    if catalog:
        own.catalog.setCurrentCatalog(catalog)
    own.catalog.setCurrentDatabase(schema)
    outcomes = []
    for number, text in enumerate(statements, 1):
        try:
            result = own.sql(text)
            names = result.columns
            # Stored under plain names, as results may repeat a name or have no columns at all; files hold no bare NULLs.
            stored = result.toDF(*[f"c{i}" for i in range(len(names))])
            stored = stored.withColumns({field.name: stored[field.name].cast("string") for field in stored.schema
                                         if isinstance(field.dataType, NullType)})
            if not names:
                stored = stored.selectExpr("true AS _")
            stored.write.parquet(f"{folder}/{number}")
            outcomes.append((number, "FINISHED", names, own.read.parquet(f"{folder}/{number}").count(), None))
        except Exception as problem:  # told in the report
            outcomes.append((number, "FAILED", [], 0, str(problem) or type(problem).__name__))
    return Worksheet(spark.createDataFrame(outcomes, REPORT), folder)
