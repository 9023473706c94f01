"""Exact duplicates by lists of verified chunk identifiers.

A normalised text is cut where its own content says so (after certain
sentence ends), each chunk gets a short identifier, and a text becomes its
ordered list of identifiers: its recipe.  The identifiers are checked against
SHA-256 digests of the chunks over the whole table, so equal recipes mean equal
texts.  Texts are read once; after that only recipes, digests and ids move.

Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepipe.llm.steps import Steps
from lakepipe.session import work_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# A chunk ends after a sentence whose last two letters fall in these classes:
# about one sentence in ten, so chunks hold about a thousand characters.
CHUNK_END = r"(?<=[aeiouy][dnrst][.!?] )"


def write_recipes(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document with its digest and chunk list, written to the work folder.

    Columns: ``row_key`` (tells repeated rows apart), ``doc_id``,
    ``text_sha256``, ``chunks`` and, under ``kept_row``, the columns to carry.
    A NULL text counts as empty.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ")
    rows = docs.select(
        F.monotonically_increasing_id().alias("row_key"), "doc_id",
        *([F.struct(*[docs[c] for c in carry]).alias("kept_row")] if carry else []),
        text.alias("normal"))
    rows = rows.select(
        *[c for c in rows.columns if c != "normal"],
        F.sha2("normal", 256).alias("text_sha256"),
        F.transform(F.split("normal", CHUNK_END),
                    lambda c: F.struct(F.xxhash64(c).alias("id"),
                                       F.unhex(F.sha2(c, 256)).alias("proof"))).alias("chunks"))
    path = work_dir(docs.sparkSession, "recipes")
    rows.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def identifiers_hold(recipes: DataFrame) -> bool:
    """Whether every chunk identifier stands for one chunk only."""
    pairs = recipes.select(F.explode("chunks").alias("c")).select("c.id", "c.proof").distinct()
    shared = pairs.groupBy("id").count().where("count > 1")
    return Steps(recipes.sparkSession).write(shared, "shared-identifiers").isEmpty()


def mark_copies(recipes: DataFrame) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to a table of recipes.

    Of equal texts the row with the smallest ``doc_id`` stays; a NULL id comes
    last, and of repeated rows with that id exactly one stays.
    """
    part = "id" if identifiers_hold(recipes) else "proof"
    listed = recipes.withColumn("recipe", F.col(f"chunks.{part}")).drop("chunks")
    groups = listed.groupBy("recipe").agg(
        F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_key")).alias("first"),
        F.count("*").alias("group_size"))
    return (listed.join(groups, "recipe")
            .withColumn("keep_id", F.col("first.doc_id"))
            .withColumn("kept", F.col("row_key") == F.col("first.row_key"))
            .drop("recipe", "first"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when they are identical after each run of white space has
    become one space.  An empty table gives an empty result.
    """
    return mark_copies(write_recipes(docs)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    recipes = write_recipes(docs, carry=tuple(docs.columns))
    dropped = Steps(docs.sparkSession).write(
        mark_copies(recipes.drop("kept_row")).where("not kept").select("row_key"), "dropped-copies")
    return recipes.join(dropped, "row_key", "left_anti").select("kept_row.*")
