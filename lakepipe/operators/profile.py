"""Table profiles and count reconciliation.

All statistics of a profile come from one aggregation pass (partial
aggregates on every task, one small final merge), then the single result row
is turned into one row per column with ``unpivot``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepipe.session import work_dir

# Columns whose estimated distinct count is below this are counted exactly.
# The estimate's relative error is about 2%, so a true count under 1,000
# can never be estimated above this bound.
EXACT_DISTINCT_BELOW = 2000


def table_profile(df: DataFrame) -> DataFrame:
    """``(position, column_name, data_type, non_null, rows)``, one row per column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(df.schema.fields)]
    entries = [F.struct(F.lit(i + 1).alias("position"),
                        F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"_nn{i}").alias("non_null"),
                        F.col("_rows").alias("rows"))
               for i, f in enumerate(df.schema.fields)]
    return (df.agg(*aggs)
            .select(F.explode(F.array(*entries)).alias("_e"))
            .select("_e.*"))


def approx_profile(df: DataFrame, rsd: float = 0.02,
                   exact_below: int = EXACT_DISTINCT_BELOW) -> DataFrame:
    """``(position, column_name, non_null, distinct_estimate)`` per column.

    Every row is stacked into one ``(column, hash)`` pair per column (a
    64-bit xxhash of the value; NULL stays NULL), so the aggregation groups
    by column with one small HyperLogLog++ sketch per group instead of one
    very wide buffer for all columns.  Map-side partial aggregation leaves
    one row per column per task before the shuffle.

    ``rsd`` 0.02 gives 4,096 registers per sketch, a standard error of about
    1.6%, so an estimate is within 5% of the truth about 99.8% of the time.

    Columns whose estimate is small are then counted exactly in a second
    pass over the pairs of those columns only, grouped by (column, hash):
    low cardinality keeps the partial aggregate tiny.  A 64-bit hash makes
    a collision among fewer than a few thousand values vanishingly unlikely.
    """
    spark = df.sparkSession
    names = df.columns
    # Hashes are written once, so the second pass reads only its own columns and ``df`` is worked out once.
    path = work_dir(spark, "column-hashes")
    df.select(*[F.when(F.col(f"`{n}`").isNotNull(), F.xxhash64(F.col(f"`{n}`"))).alias(f"h{i}")
                for i, n in enumerate(names)]).write.parquet(path)
    hashes = spark.read.parquet(path)

    def stacked(columns: list[int]) -> DataFrame:
        return hashes.select(F.inline(F.array(*[F.struct(F.lit(i).alias("k"), F.col(f"h{i}").alias("h")) for i in columns])))

    first = {r["k"]: r for r in stacked(list(range(len(names)))).groupBy("k").agg(
        F.count("h").alias("nn"), F.approx_count_distinct("h", rsd).alias("est")).collect()}
    non_null = [first[i]["nn"] if i in first else 0 for i in range(len(names))]
    estimate = [first[i]["est"] if i in first else 0 for i in range(len(names))]
    small = [i for i in range(len(names)) if estimate[i] < exact_below]
    if small:
        exact = {r["k"]: r["count"] for r in
                 stacked(small).where(F.col("h").isNotNull())
                 .distinct().groupBy("k").count().collect()}
        for i in small:
            estimate[i] = exact.get(i, 0)
    rows = [(i + 1, names[i], int(non_null[i]), int(estimate[i])) for i in range(len(names))]
    return spark.createDataFrame(
        rows, "position int, column_name string, non_null bigint, distinct_estimate bigint")


def reconcile_counts(named: dict[str, DataFrame]) -> DataFrame:
    """``(source, row_count, agree)``: one labelled count per way of reading.

    Each count is its own aggregate; the union is a handful of rows, and
    ``agree`` compares the smallest and largest count over all of them.
    """
    counts = [df.agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(label).alias("source"), "row_count")
              for label, df in named.items()]
    union = reduce(DataFrame.unionByName, counts)
    both = union.agg(F.collect_list(F.struct("source", "row_count")).alias("_all"),
                     F.min("row_count").alias("_lo"), F.max("row_count").alias("_hi"))
    return (both.select(F.explode("_all").alias("_e"), (F.col("_lo") == F.col("_hi")).alias("agree"))
            .select("_e.source", "_e.row_count", "agree"))
