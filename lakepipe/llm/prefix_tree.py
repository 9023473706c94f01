"""The tree of beginnings that conversations share, and what sharing them saves.

A node stands for a sequence of first turns; a model that has read it once can go on from there
for every conversation that begins so.  Conversations are first grouped by fixed-length blocks of
turns: equal digests of all turns up to a block's end mean equal paths, so each distinct
block is looked at once, however many conversations take it.  Only where different blocks follow
the same beginning are the turns inside them grouped one by one.

Digests are running XORs of hashes that include each turn's place, so they come from one sort of
small rows; texts are read once and never grouped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

import lakepipe
from lakepipe.session import ship_package, work_dir

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_TURNS = 4

KEY = ["depth", "path1", "path2"]
NODE = [*KEY, "parent1", "parent2", "words", "words_before"]


def _written(frame: DataFrame, name: str) -> DataFrame:
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation and depth, the textless beginning at depth 0 included.

    ``path1, path2`` tell the sequence of turns up to this depth, ``parent1, parent2`` the one before it;
    ``words_before`` counts the words of the turns before this one.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # Written first: Spark takes a union of inputs dealt out alike for dealt out itself and groups it without an
    # exchange, although adaptive execution may have merged their partitions differently.
    said = _written(turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.lit(True).alias("spoken"), "turn",
        F.sha2(F.concat_ws(":", F.length(role), role, text), 256).alias("said"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")), "spoken-turns")
    ids = said.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select("conv_id"))
    starts = ids.distinct().select("conv_id", F.lit(False), F.lit(None), F.lit(""), F.lit(0))
    order = Window.partitionBy("conv_id").orderBy("spoken", F.asc_nulls_first("turn"), "said")
    up_to_here = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = said.union(starts).withColumn("depth", F.row_number().over(order) - 1)
    hashed = numbered.withColumns({
        "own1": F.when(F.col("spoken"), F.xxhash64("depth", "said")).otherwise(0),
        "own2": F.when(F.col("spoken"), F.xxhash64("said", "depth")).otherwise(0)})
    return hashed.withColumns({
        "path1": F.bit_xor("own1").over(up_to_here), "path2": F.bit_xor("own2").over(up_to_here),
        "words_before": F.sum("words").over(up_to_here) - F.col("words")}).select(
        "conv_id", *KEY, F.col("path1").bitwiseXOR(F.col("own1")).alias("parent1"),
        F.col("path2").bitwiseXOR(F.col("own2")).alias("parent2"), "words", "words_before")


def turn_blocks(paths: DataFrame) -> DataFrame:
    """``conv_id, turns``: each conversation in blocks of ``BLOCK_TURNS`` depths."""
    return (paths.groupBy("conv_id", F.floor(F.col("depth") / BLOCK_TURNS).alias("block"))
            .agg(F.array_sort(F.collect_list(F.struct(*NODE))).alias("turns")).drop("block"))


def gather(blocks: DataFrame, values: dict[str, Callable[[str], Column]]) -> DataFrame:
    """Every node of the tree with ``values`` aggregated over the conversations that pass through it."""
    def merged() -> list[Column]:
        return [how(name).alias(name) for name, how in values.items()]

    last = F.element_at("turns", -1)
    same = (blocks.groupBy(*[last[name].alias(name) for name in KEY])
            .agg(F.first("turns").alias("turns"), *merged()).drop(*KEY))
    same = same.withColumns({name: F.col("turns")[0][name] for name in ("depth", "parent1", "parent2")})
    beginning = ["depth", "parent1", "parent2"]
    # All conversations part at the start; a later beginning may go on in one way only.
    later = same.where("depth > 0")
    alone = later.groupBy(*beginning).count().where("count = 1").drop("count").withColumn("alone", F.lit(True))
    flagged = (later.join(alone, beginning, "left")
               .unionByName(same.where("depth = 0").withColumn("alone", F.lit(None).cast("boolean"))))
    turns = flagged.select("alone", *values, F.inline("turns"))
    return (turns.where("alone").select(*NODE, *values)
            .unionByName(turns.where("alone IS NULL").groupBy(*NODE).agg(*merged())))


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined, ascending ``conv_id`` of each key; ids are read as a stream, never as a list."""
    ship_package(ends.sparkSession, lakepipe)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None

        def rows(done: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip([*KEY, "ends_sha256"], row)) for row in done],
                                              pa.schema([("depth", pa.int32()), ("path1", pa.int64()),
                                                         ("path2", pa.int64()), ("ends_sha256", pa.string())]))

        for batch in batches:
            done = []
            for *key, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
                if key == current:
                    running.update(b",%d" % conv_id)
                    continue
                if current is not None:
                    done.append((*current, running.hexdigest()))
                current, running = key, hashlib.sha256(b"%d" % conv_id)
            yield rows(done)
        if current is not None:
            yield rows([(*current, running.hexdigest())])

    return (ends.select(*KEY, F.col("conv_id").cast("long")).repartition(*KEY).sortWithinPartitions(*KEY, "conv_id")
            .mapInArrow(digest, "depth int, path1 long, path2 long, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    ``conv_id`` is the smallest conversation that begins so, ``parent_conv_id`` that of the beginning one
    turn shorter, ``n_convs`` and ``n_children`` count conversations and next turns, ``n_leaves`` the
    beginnings below (or here) that nothing follows, ``saved_tokens`` the words below (and here) that need not
    be read again, and ``ends_sha256`` tells which conversations end here.

    Turns go by ``turn``, NULL first, equal ones by the digest of what they say; a NULL role or text is
    empty.  ``conversations`` adds ids that may have no turns.  Turns without a ``conv_id`` belong to no
    conversation and are left out.  Without conversations there are no nodes.
    """
    paths = _written(turn_paths(turns, conversations), "turn-paths")
    blocks = _written(turn_blocks(paths), "turn-blocks")
    nodes = gather(blocks.withColumn("n_convs", F.lit(1).cast("long")).withColumn("least", F.col("conv_id")),
                   {"n_convs": F.sum, "least": F.min}).withColumnRenamed("least", "conv_id")
    children = (nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent1").alias("path1"),
                                                 F.col("parent2").alias("path2"))
                .agg(F.count("*").alias("n_children")))
    nodes = _written(nodes.join(children, KEY, "left").fillna(0, ["n_children"]), "prefix-nodes")

    # A conversation owns the nodes of which it is the smallest member.  All other words on its path were
    # read before, for a smaller conversation.
    owned = nodes.groupBy("conv_id").agg(F.sum("words").alias("own_words"),
                                         F.max((F.col("n_children") == 0).cast("long")).alias("leaves"))
    shared = _written(
        paths.groupBy("conv_id").agg(F.sum("words").alias("all_words"))
        .join(owned, "conv_id", "left").fillna(0, ["own_words", "leaves"])
        .select("conv_id", (F.col("all_words") - F.col("own_words")).alias("shared_words"), "leaves"), "shared-words")
    below = gather(blocks.join(shared, "conv_id").drop("conv_id"), {"shared_words": F.sum, "leaves": F.sum})

    ends = paths.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("end")).select("end.*", "conv_id")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("path1").alias("parent1"),
                           F.col("path2").alias("parent2"), F.col("conv_id").alias("parent_conv_id"))
    # Below a node, its owner has shared nothing; the others have shared what lies above it as well.
    saved = (F.col("shared_words") - F.col("owner_shared") - (F.col("n_convs") - 1) * F.col("words_before"))
    return (nodes.join(below.select(*KEY, "shared_words", "leaves"), KEY)
            .join(shared.select("conv_id", F.col("shared_words").alias("owner_shared")), "conv_id")
            .join(parents, ["depth", "parent1", "parent2"], "left")
            .join(member_digests(ends), KEY, "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    F.col("leaves").alias("n_leaves"), saved.alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
