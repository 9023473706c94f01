"""Exact Jaccard join of texts by PartEnum signatures over word shingles.

If two shingle sets are similar enough, few shingles are in only one of them.  So when
the domain of shingles is cut into more parts than that, the sets agree in at least one
part; and when the parts come in groups of three, they agree in two parts of some group.
Each pair of parts of each group gives a signature, the sum of the shingles' hashes
in it.  Similar sets of one size band thus share a signature, whatever their shingles.

Equal sets are one class from the start.  Within a signature, every class is first
compared with the smallest one only, then with a few drawn by chance, since the smallest
may be unlike the others.  Once those links have joined near copies, only classes of
different components are left to compare.  So a group of thousands of near copies gives
pairs in proportion to its size, and no link is lost.
Signatures shared by the same classes bring the same pairs together, so one of them is enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

import lakepipe
from lakepipe.llm.components import connected_components
from lakepipe.llm.shingles import mix, shingle_set
from lakepipe.llm.steps import Steps
from lakepipe.session import ship_package

# A size band's largest set has about this many times the shingles of its smallest.
BAND_GROWTH = Fraction(13, 10)

# Fewest 64-bit words of the sketch that pairs are held against before their sets are
# read.  Sketches double in length with the set, since a short one cannot tell large sets apart.
SKETCH_WORDS = 32

# The sketch folded to this many words settles most pairs faster.
FOLDED_WORDS = 4

# Signatures are matched in this many turns: only one turn's share is shuffled at a time.
MATCHING_TURNS = 4

# Classes of a signature that all its others are compared with before the rest.
DRAWN_PIVOTS = 4


@dataclass(frozen=True)
class Signatures:
    """Signatures and sketches for sets whose Jaccard similarity must reach ``similarity``."""
    similarity: Fraction
    grouped: bool = True

    def most_different(self, total: int) -> int:
        """Most shingles in only one of two similar sets with ``total`` shingles together."""
        share = self.similarity / (1 + self.similarity)
        return total - 2 * -(-share.numerator * total // share.denominator)

    def bands(self, size: int) -> Iterator[tuple[int, int]]:
        """``(smallest, largest)`` size of the bands in which a set takes part.

        A set also joins the next band if a similar set could lie there.
        """
        low, high = 1, 1
        while high < size:
            low, high = high + 1, max(high + 1, int(high * BAND_GROWTH))
        yield low, high
        if size >= self.similarity * (high + 1):
            yield high + 1, max(high + 1, int(high * BAND_GROWTH))

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """The signatures of a set, distinct; an empty set has none."""
        out = [np.empty(0, dtype=np.uint64)]
        for low, high in self.bands(len(shingles)) if len(shingles) else ():
            different = max(self.most_different(2 * high), self.most_different(2 * high - 1))
            # One group of parts more than twice fits into the differences: some group has at most one.
            parts = 3 if self.grouped and different else 1
            # Without groups, spare parts make similar sets agree in more than ``spare`` of them, so a
            # set may leave out up to that many empty parts, which unrelated sets share too.
            spare = 0 if parts == 3 or not different else different // 8 + 1
            groups = different // 2 + 1 if parts == 3 else different + 1 + spare
            values = mix(shingles + np.uint64(low))
            place = (values % np.uint64(groups * parts)).astype(np.int64)
            order = np.argsort(place, kind="stable")
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[order])])
            ends = np.searchsorted(place[order], np.arange(groups * parts + 1))
            part_sums = (sums[ends[1:]] - sums[ends[:-1]]).reshape(groups, parts)
            label = np.arange(groups, dtype=np.uint64) * np.uint64(4) + np.uint64(low << 32)
            if parts == 1:
                filled = ends[1:] > ends[:-1]
                signed = mix(part_sums[:, 0] + mix(label))
                out.append(signed[filled] if len(filled) - filled.sum() <= spare else signed)
            else:
                everything = part_sums.sum(axis=1)
                out += [mix(everything - part_sums[:, left_out] + mix(label + np.uint64(left_out + 1)))
                        for left_out in range(parts)]
        return np.unique(np.concatenate(out))


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Parities of the shingles per hashed bit: sets differ in at least as many elements as bits.

    There is a bit for every shingle at least.
    """
    size = 64 * SKETCH_WORDS
    while size < len(shingles):
        size *= 2
    places = mix(shingles ^ np.uint64(0x5BD1E995)) % np.uint64(size)
    bits = np.bincount(places.astype(np.int64), minlength=size) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _set_key(shingles: np.ndarray) -> int | None:
    """One number for the whole set; NULL for an empty one."""
    if not len(shingles):
        return None
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _describe(docs: DataFrame, width: int, signatures: Signatures) -> DataFrame:
    """``doc_id, set_key, n_shingles, sketch, signatures`` of every document.

    A task gives a set's sketch and signatures once, however many copies it reads;
    they are NULL for the others.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int | None] = {None}
        for batch in batches:
            keys, sizes, sketches, signed = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                keys.append(_set_key(shingles))
                sizes.append(len(shingles))
                again = keys[-1] in done
                sketches.append(None if again else _sketch(shingles))
                signed.append(None if again else signatures.of(shingles).view(np.int64))
                done.add(keys[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(sketches, pa.list_(pa.int64())), pa.array(signed, pa.list_(pa.int64()))],
                ["doc_id", "set_key", "n_shingles", "sketch", "signatures"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {id_type}, set_key long, n_shingles long, sketch array<long>, "
                  "signatures array<long>")


def _shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_key(shingles)], pa.int64()),
                     pa.array([shingles.view(np.int64)], pa.list_(pa.int64()))], ["set_key", "shingles"])

    return docs.select("text").mapInArrow(read, "set_key long, shingles array<long>")


def _common(similarity: Fraction, total: Column) -> Column:
    """Fewest shingles that similar sets with ``total`` shingles together have in common."""
    share = similarity / (1 + similarity)
    return F.ceil(total * share.numerator / share.denominator - 1e-9)


def _sizes_fit(similarity: Fraction, a: str, b: str) -> Column:
    """Whether sizes and folded sketches leave room for the wanted similarity."""
    total = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    common = _common(similarity, total)
    folded = sum((F.bit_count(F.col(f"{a}.fold{i}").bitwiseXOR(F.col(f"{b}.fold{i}")))
                  for i in range(FOLDED_WORDS)), F.lit(0))
    return (common <= F.least(f"{a}.n_shingles", f"{b}.n_shingles")) & (folded <= total - 2 * common)


def _different_bits(a: Column, b: Column) -> Column:
    """Bits in which two sketches differ; the longer one is folded if it has twice the length.

    Sketches of sizes further apart count as equal, so that the sets decide.
    """
    def count(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda v, w: F.bit_count(v.bitwiseXOR(w))),
                           F.lit(0), lambda total, bits: total + bits)

    def halved(x: Column, words: Column) -> Column:
        return F.zip_with(F.slice(x, 1, words), F.slice(x, words + 1, words), lambda v, w: v.bitwiseXOR(w))

    return (F.when(F.size(a) == F.size(b), count(a, b))
            .when(F.size(a) == 2 * F.size(b), count(halved(a, F.size(b)), b))
            .when(F.size(b) == 2 * F.size(a), count(a, halved(b, F.size(a))))
            .otherwise(0))


def _sketches_fit(similarity: Fraction, a: str, b: str) -> Column:
    """Whether the whole sketches leave room for the wanted similarity."""
    total = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return _different_bits(F.col(f"{a}.sketch"), F.col(f"{b}.sketch")) <= total - 2 * _common(similarity, total)


def _promising(pairs: DataFrame, sketched: DataFrame, similarity: Fraction) -> DataFrame:
    """The ``pairs`` (``a, b`` set keys) that sizes and sketches leave room for.

    Whole sketches are much larger than the pairs, so they only join those that the folded ones leave.
    """
    for fits, sides in ((_sizes_fit, sketched.drop("sketch")),
                        (_sketches_fit, sketched.select("set_key", "n_shingles", "sketch"))):
        pairs = (pairs.join(sides.withColumnRenamed("set_key", "a"), "a").alias("m")
                 .join(sides.alias("p"), (F.col("m.b") == F.col("p.set_key")) & fits(similarity, "m", "p"))
                 .select("m.a", "m.b"))
    return pairs


def _folded(sketch: str) -> list[Column]:
    """The sketch's words folded together; still parities, of fewer and larger bits."""
    return [F.aggregate(F.filter(sketch, lambda _, at: at % FOLDED_WORDS == k),
                        F.lit(0).cast("long"), lambda x, y: x.bitwiseXOR(y)).alias(f"fold{k}")
            for k in range(FOLDED_WORDS)]


def _links(pairs: DataFrame, classes: DataFrame, docs: DataFrame, width: int, similarity: Fraction) -> DataFrame:
    """The ``pairs`` (``a, b`` set keys) whose sets really are similar."""
    steps = Steps(docs.sparkSession)
    pairs = steps.write(pairs, "candidate-pairs")
    asked = pairs.select("a").union(pairs.select("b")).distinct().toDF("set_key")
    # Written first: Spark then knows how few they are, and need not shuffle the texts to find them.
    readers = steps.write(classes.join(asked, "set_key").select(F.col("holder").alias("doc_id")), "set-holders")
    sets = steps.write(_shingle_sets(docs.join(readers, "doc_id", "left_semi"), width)
                       .dropDuplicates(["set_key"]), "shingle-sets")
    common = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - common
    return steps.finish(
        pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
        .where(common * similarity.denominator >= union * similarity.numerator).select("a", "b"), "links")


def _shared_signatures(described: DataFrame, steps: Steps) -> DataFrame:
    """``signature, set_key, pivot`` for signatures of two sets or more; the pivot is the smallest set."""
    found = []
    for turn in range(MATCHING_TURNS):
        # Dealt out by signature once, for both the counting and the join.
        signed = (described.select("set_key", F.explode("signatures").alias("signature"))
                  .where(F.pmod("signature", F.lit(MATCHING_TURNS)) == turn).repartition("signature"))
        shared = signed.groupBy("signature").agg(F.min("set_key").alias("pivot"), F.max("set_key").alias("top"))
        found.append(steps.write(signed.join(shared.where("pivot < top"), "signature")
                                 .select("signature", "set_key", "pivot").distinct(), "matched-signatures"))
    members = steps.write(reduce(DataFrame.union, found), "shared-signatures")
    steps.drop(*found)
    return members


def _crowds(members: DataFrame) -> DataFrame:
    """One signature of each distinct group of three sets or more that share one."""
    groups = members.groupBy("signature").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_key")).alias("x"),
        F.bit_xor(F.xxhash64(F.lit(1), "set_key")).alias("y"))
    return groups.where("n > 2").groupBy("n", "x", "y").agg(F.min("signature").alias("signature")).select("signature")


def _placed(crowds: DataFrame, links: DataFrame) -> DataFrame:
    """``signature, set_key, component, main``: the components of a signature's sets and of its pivot."""
    groups = connected_components(links)
    return (crowds.join(groups.toDF("set_key", "component"), "set_key", "left")
            .join(groups.toDF("pivot", "main"), "pivot", "left")
            .select("signature", "set_key", F.coalesce("component", "set_key").alias("component"),
                    F.coalesce("main", "pivot").alias("main")))


def _drawn_pairs(placed: DataFrame) -> DataFrame:
    """``a, b``: sets outside the pivot's component with a few of them, drawn anew for each signature."""
    outside = placed.where("component != main").select("signature", "set_key", "component")
    chance = F.xxhash64("signature", "set_key")
    drawn = (outside.groupBy("signature", F.pmod(chance, F.lit(DRAWN_PIVOTS)).alias("share"))
             .agg(F.min(F.struct(chance.alias("chance"), "set_key", "component")).alias("drawn"))
             .select("signature", "drawn.set_key", "drawn.component"))
    return (outside.alias("m").join(drawn.alias("p"), (F.col("m.signature") == F.col("p.signature"))
                                    & (F.col("m.component") != F.col("p.component")))
            .select(F.least("m.set_key", "p.set_key").alias("a"), F.greatest("m.set_key", "p.set_key").alias("b"))
            .distinct())


def jaccard_components(docs: DataFrame, width: int = 3, similarity: Fraction = Fraction(9, 10),
                       grouped: bool = True) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents link when the Jaccard similarity of their distinct ``width``-word
    shingles reaches ``similarity``; ``component_id`` is the smallest ``doc_id`` that links
    reach.  Texts without words link with nothing.  Texts of which every copy has
    a NULL id link with nothing but those copies, and have no component id.
    """
    ship_package(docs.sparkSession, lakepipe)
    steps = Steps(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    described = steps.write(_describe(docs, width, Signatures(similarity, grouped)), "described-sets")
    sized = steps.write(described.select("doc_id", "set_key", "n_shingles"), "set-sizes")
    classes = steps.write(described.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("holder"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch", ignorenulls=True).alias("sketch")).select("*", *_folded("sketch")), "set-classes")
    members = _shared_signatures(described, steps)
    steps.drop(described)
    sketched = classes.drop("holder")

    stars = members.where("set_key > pivot").select(F.col("pivot").alias("a"), F.col("set_key").alias("b")).distinct()
    links = _links(_promising(stars, sketched, similarity), classes, docs, width, similarity)

    crowds = steps.write(members.where("set_key > pivot").join(_crowds(members), "signature", "left_semi"), "crowds")
    placed = steps.write(_placed(crowds, links), "placed-signatures")
    drawn = _drawn_pairs(placed)
    links = links.union(_links(_promising(drawn, sketched, similarity), classes, docs, width, similarity))

    # The pivot has met all others by now.  Of the rest, a pair from two components
    # has a member outside the pivot's component.
    placed = steps.write(_placed(crowds, links), "placed-signatures")
    outside = placed.where("component != main")
    mixed = placed.join(outside.select("signature").distinct(), "signature", "left_semi")
    once = (F.col("p.component") == F.col("p.main")) | (F.col("m.set_key") < F.col("p.set_key"))
    rest = (outside.join(sketched, "set_key").alias("m")
            .join(mixed.join(sketched, "set_key").alias("p"),
                  (F.col("m.signature") == F.col("p.signature")) & (F.col("m.component") != F.col("p.component"))
                  & once & _sizes_fit(similarity, "m", "p") & _sketches_fit(similarity, "m", "p"))
            .select(F.least("m.set_key", "p.set_key").alias("a"), F.greatest("m.set_key", "p.set_key").alias("b"))
            .distinct())
    links = links.union(_links(rest, classes, docs, width, similarity))

    groups = connected_components(links).toDF("set_key", "component")
    named = classes.join(groups, "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key")).select("set_key", "holder", "component")
    smallest = named.groupBy("component").agg(F.min("holder").alias("component_id"))
    named = named.join(smallest, "component").select("set_key", "component_id")
    return steps.finish(
        sized.join(named, "set_key", "left")
        .select("doc_id", "n_shingles", F.when(F.col("set_key").isNull(), F.col("doc_id"))
                .otherwise(F.col("component_id")).alias("component_id")), "components")


def drop_near_duplicates(docs: DataFrame, width: int = 5, similarity: Fraction = Fraction(4, 5)) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their component, with all columns.

    Rows without an id stay.
    """
    found = jaccard_components(docs, width, similarity, grouped=False)
    dropped = Steps(docs.sparkSession).write(
        found.where("component_id != doc_id").select("doc_id").distinct(), "dropped-near-copies")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
