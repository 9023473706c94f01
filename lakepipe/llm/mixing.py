"""Mixing sources to target weights by Pareto order sampling.

A source's target divided by its size says how often each of its words should
appear.  The whole part of that ratio gives every document certain copies.  For
the rest, documents are ranked by random odds divided by inclusion odds and
taken in that order until the source's remaining words are used up.  One more may go
beyond them if that brings the source nearer to its target.

The random numbers come from hashes of the rows, so reruns agree.  A source's
rows are never gathered in one task: counts per rank range find the range in which
the last document falls, and only that range is put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakepipe.session import work_dir

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
RANK_RANGES = 4096

# Ranking stops at a document that is too long for what is left; further turns
# fill the gap with shorter ones.
TURNS = 3

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to ``source, source_size``, one row per source.

    Sources in code-point order (NULL last) take the weights in turn and share
    the sum of all sizes.  Targets stop at ``most_copies`` times the source's size;
    the excess goes to the others by weight.  Sources reach their limit in the
    order of limit over weight, so running sums give the final share.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = sizes.withColumn("weight", F.get(
        F.lit(list(weights)), (F.row_number().over(in_order) - 1) % len(weights)))
    weighted = weighted.withColumn("limit", most_copies * F.col("source_size"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weight_left = (F.sum("weight").over(everything)
                   - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    shares = weighted.withColumn("share", left / weight_left)
    reached = F.col("limit") <= F.col("share") * F.col("weight")
    # The first source under its limit sets the share of all that follow.
    final = F.min(F.when(~reached, F.struct(F.col("limit") / F.col("weight"), F.col("share"))))
    return (shares.withColumn("final", final.over(everything)["share"])
            .withColumn("target", F.when(F.col("final").isNull(), F.col("limit")).otherwise(
                F.least(F.col("limit"), F.col("final") * F.col("weight"))).cast("double"))
            .select("source", "source_size", "target"))


def _fill(rows: DataFrame) -> DataFrame:
    """Take one extra copy of documents in rank order while they fit the gap.

    ``rows`` has ``source, gap, size, rank, row_key, extra``; a row that is taken
    gets ``extra`` 1.
    """
    used = F.sum(F.col("extra") * F.col("size"))
    left = rows.groupBy("source").agg((F.first("gap") - used).alias("left"))
    rows = (rows.join(left.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .drop("of"))
    fits = (F.col("extra") == 0) & (F.col("size") > 0) & (F.col("size") <= F.col("left"))
    rows = rows.withColumn("range", F.when(fits, F.floor(
        F.col("rank") / (1 + F.col("rank")) * RANK_RANGES)))
    words = rows.where("range IS NOT NULL").groupBy("source", "range").agg(F.sum("size").alias("words"))
    in_order = Window.partitionBy("source").orderBy("range")
    words = words.select(F.col("source").alias("of"), F.col("range").alias("in_range"),
                         F.sum("words").over(in_order).alias("end"), "words")
    rows = (rows.join(words, F.col("source").eqNullSafe(F.col("of"))
                      & (F.col("range") == F.col("in_range")), "left").drop("of", "in_range"))
    # Ranges that end within the gap are taken whole; only the one that crosses it is put in order.
    start = F.col("end") - F.col("words")
    crosses = F.coalesce((start < F.col("left")) & (F.col("end") > F.col("left")), F.lit(False))
    inside = Window.partitionBy("source").orderBy("rank", "size", "row_key")
    ordered = rows.where(crosses).withColumn("hit", start + F.sum("size").over(inside) <= F.col("left"))
    others = rows.where(~crosses).withColumn(
        "hit", F.coalesce(F.col("end") <= F.col("left"), F.lit(False)))
    return (others.unionByName(ordered)
            .withColumn("extra", F.col("extra") + F.col("hit").cast("int"))
            .drop("left", "range", "words", "end", "hit"))


def _cross(rows: DataFrame) -> DataFrame:
    """Take one more document of each source, the first that brings it nearer to its target."""
    left = rows.groupBy(F.col("source").alias("of")).agg(
        (F.first("gap") - F.sum(F.col("extra") * F.col("size"))).alias("left"))
    nearer = (F.col("extra") == 0) & (F.col("size") > 0) & (F.col("size") < 2 * F.col("left"))
    first = (rows.join(left, F.col("source").eqNullSafe(F.col("of"))).where(nearer)
             .groupBy("of").agg(F.min(F.struct("rank", "size", "row_key")).alias("first"))
             .select(F.col("first.row_key").alias("row_key"), F.lit(1).alias("more")))
    return (rows.join(first, "row_key", "left")
            .withColumn("extra", F.col("extra") + F.coalesce("more", F.lit(0))).drop("more"))


def _written(frame: DataFrame, name: str) -> DataFrame:
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def count_copies(sized: DataFrame, weights: Sequence[int] = WEIGHTS,
                 most_copies: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How often each document enters the mix.

    ``sized`` has ``row_key, doc_id, source, size`` (words).  Adds ``source_size``,
    ``target`` and ``copies``.  Documents without words are in the mix once if
    their source is wanted at all in whole copies, and never for the rest.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, most_copies).withColumnRenamed("source", "of")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    chance = F.greatest(F.col("ratio") - F.col("whole"), F.lit(1e-12))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = (sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
            .withColumn("ratio", ratio)
            .withColumn("whole", F.floor("ratio").cast("int"))
            .withColumn("gap", (F.col("target") - F.col("whole") * F.col("source_size")).cast("long"))
            .withColumn("rank", uniform / (1 - uniform) / (chance / (1 - chance)))
            .withColumn("extra", F.lit(0)).drop("ratio"))
    for _ in range(TURNS):
        rows = _written(_fill(rows), "mixing")
    return _cross(rows).withColumn("copies", F.col("whole") + F.col("extra")).drop("whole", "extra", "gap", "rank")


def _sized(docs: DataFrame, *carry) -> DataFrame:
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return _written(docs.select(F.monotonically_increasing_id().alias("row_key"), "doc_id", "source",
                                size.alias("size"), *carry), "document-sizes")


def mix_sizes(docs: DataFrame, weights: Sequence[int] = WEIGHTS,
              most_copies: int = MOST_COPIES) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``docs``.

    ``taken`` counts the document's words in the mix, repeats included; a NULL
    text has no words.
    """
    return count_copies(_sized(docs), weights, most_copies).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mix_documents(docs: DataFrame, weights: Sequence[int] = WEIGHTS,
                  most_copies: int = MOST_COPIES) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as often as the targets ask."""
    sized = _sized(docs, F.struct(*[docs[c] for c in docs.columns]).alias("mixed"))
    copies = count_copies(sized.drop("mixed"), weights, most_copies).where("copies > 0")
    return (sized.select("row_key", "mixed").join(copies.select("row_key", "copies"), "row_key")
            .select("mixed", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("mixed.*"))
