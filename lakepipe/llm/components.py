"""Connected components of a link table, as a chain of Spark joins.

Alternates two steps that keep components as they are: every node hands its larger
neighbours to its smallest one, then every node hands its smaller neighbours to
the smallest.  The links end as stars around each component's smallest node.
Each step is written out, so plans stay short and lost executors cost one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepipe.llm.steps import Steps


def _to_smallest(links: DataFrame, wanted: str) -> DataFrame:
    """Link each neighbour ``b`` of ``a`` that meets ``wanted`` to the smallest of all of them."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = links.join(least, "a").where(wanted).select(F.col("b").alias("x"), F.col("least").alias("y"))
    own = least.where("least < a").select(F.col("a").alias("x"), F.col("least").alias("y"))
    return moved.union(own).where("x > y").distinct()


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: every linked node with its component's smallest node.

    ``links`` has two columns of one orderable type, in either direction; links of a node
    to itself are ignored.  Nodes without links are not in the result.
    """
    steps = Steps(links.sparkSession)
    links = steps.write(links.toDF("x", "y").select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y"))
                        .where("x > y").distinct(), "links")
    before = None
    while (now := _checksum(links)) != before:
        before = now
        both = links.select(F.col("x").alias("a"), F.col("y").alias("b")).union(links.select("y", "x"))
        large = _to_smallest(both, "b > a")
        small = _to_smallest(large.select(F.col("x").alias("a"), F.col("y").alias("b")), "b < a")
        links = steps.finish(small, "links")
    centres = links.select("y").distinct()
    return links.union(centres.select("y", "y")).toDF("node", "component")
