"""Passages that occur earlier in a corpus, found and removed to the byte.

A byte goes if a string of ``WINDOW`` bytes that starts earlier in the corpus covers it again.  All such
strings, one per byte, are ordered through ``WINDOW`` bytes by most significant digits first, and
equal groups are the repeats.  Strings are sorted in packs, so that whole copied texts cost a few rows:

1. The first digit is the string's anchor: of the ``ANCHOR`` bytes at each of its places, those with the
   smallest hash.  Equal strings have the same anchor at the same place, and neighbours mostly share
   theirs; strings around one anchor form a pack.  An anchor that occurs once ends the search for its pack.
2. The second digit is the whole pack.  All strings of a pack that occurred earlier are repeats.
3. Only where unlike packs share an anchor are first packs unpacked and ordered string by string.

Anchors and packs are told apart by two independent 64-bit hashes, compared together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

import lakepipe
from lakepipe.session import ship_package, work_dir

WINDOW = 100
ANCHOR = 32
CHOICES = WINDOW - ANCHOR + 1

# Strings are hashed this many at a time, so working arrays stay small however long a text is.
PIECE = 1 << 19

_SEED = np.random.Generator(np.random.PCG64(100))
_BYTES1, _BYTES2 = _SEED.integers(1, 2**64 - 1, size=(2, 256), dtype=np.uint64)
_FACTOR = 0x9E3779B97F4A7C15 | 4
_UP = np.full(PIECE + 2 * WINDOW, _FACTOR, np.uint64)
_DOWN = np.full(PIECE + 2 * WINDOW, pow(_FACTOR, -1, 1 << 64), np.uint64)
_UP[0] = _DOWN[0] = 1
_UP, _DOWN = np.multiply.accumulate(_UP), np.multiply.accumulate(_DOWN)

UNITS = "id long, text_code long, start int, strings int, anchor long, pack long, repeated boolean"


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _anchor_hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each place on."""
    hashes, width = _BYTES1[codes], 1
    while width < ANCHOR:
        hashes = _mix(hashes[:-width] * np.uint64(3) + hashes[width:])
        width *= 2
    return hashes


def _first_least(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each ``width`` neighbouring values first stands; looks at 40 bits of them."""
    count = len(values) - width + 1
    marked = (values & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(values), dtype=np.uint64)
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max)
    blocks[:len(values)] = marked
    blocks = blocks.reshape(-1, width)
    so_far = np.minimum.accumulate(blocks, axis=1).ravel()
    to_come = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(to_come[:count], so_far[width - 1:width - 1 + count])
            & np.uint64(0xFFFFFF)).astype(np.int64)


def _packs(codes: np.ndarray, ends: np.ndarray, wanted: np.ndarray | None) -> Iterator[tuple[np.ndarray, ...]]:
    """``start, strings, anchor, pack`` of the texts in ``codes``, piece by piece.

    ``ends`` holds where each text ends.  With ``wanted``, a mark per byte, every marked string is a
    pack of its own and the others are left out.
    """
    for first in range(0, len(codes) - WINDOW + 1, PIECE):
        piece = codes[first:first + PIECE + WINDOW - 1]
        count = len(piece) - WINDOW + 1
        # A string must end before its text does.
        text_ends = ends[np.searchsorted(ends, np.arange(first, first + count), side="right")]
        valid = np.arange(first, first + count) + WINDOW <= text_ends
        if wanted is not None:
            valid &= wanted[first:first + count]
        if not valid.any():
            continue
        hashes = _anchor_hashes(piece)
        anchors = _first_least(hashes, CHOICES)
        inside = np.flatnonzero(valid)
        if wanted is None:
            new = np.flatnonzero(np.diff(anchors[inside], prepend=-1) != 0)
            starts, strings = inside[new], np.diff(np.append(new, len(inside)))
        else:
            starts, strings = inside, np.ones(len(inside), np.int64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES2[piece] * _UP[:len(piece)])])
        stops = starts + strings + WINDOW - 1
        packs = _mix((sums[stops] - sums[starts]) * _DOWN[starts] + strings.astype(np.uint64))
        yield starts + first, strings, hashes[anchors[starts]].view(np.int64), packs.view(np.int64)


def _units(docs: DataFrame, unpacked: bool = False) -> DataFrame:
    """The packs of ``docs`` (``id, text_code, text`` as bytes), or its strings from the spans in the column ``open``.

    What a batch of texts holds twice is settled at once: only the first is left to be compared with other
    batches, so a passage in every text costs one row a batch.  Later ones are marked ``repeated``.
    """
    ship_package(docs.sparkSession, lakepipe)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            ends = np.cumsum([len(text) for text in texts], dtype=np.int64)
            codes = np.frombuffer(b"".join(texts), np.uint8)
            wanted = None
            if unpacked:
                wanted = np.zeros(len(codes), bool)
                for begin, spans in zip(ends - [len(text) for text in texts], batch.column("open").to_pylist()):
                    for span in spans:
                        wanted[begin + span["start"]:begin + span["stop"] - WINDOW + 1] = True
            parts = list(_packs(codes, ends, wanted))
            if not parts:
                continue
            places, strings, anchors, packs = (np.concatenate(part) for part in zip(*parts))
            row = np.searchsorted(ends, places, side="right")
            starts = places - np.append(0, ends)[row]
            ids, text_codes = (batch.column(name).to_numpy()[row] for name in ("id", "text_code"))
            order = np.lexsort((starts, text_codes, ids, packs, anchors))

            def as_before(values: np.ndarray) -> np.ndarray:
                return values[order[1:]] == values[order[:-1]]

            # Copies of one row stand at the same place; neither is earlier.
            repeated = np.zeros(len(order), bool)
            repeated[order[1:]] = (as_before(anchors) & as_before(packs)
                                   & ~(as_before(ids) & as_before(text_codes) & as_before(starts)))
            goes_on = (repeated[1:] & repeated[:-1] & (row[1:] == row[:-1]) & (starts[1:] == starts[:-1] + strings[:-1]))
            heads = np.flatnonzero(np.append(True, ~goes_on))
            # Settled rows need no partner: they are dealt out evenly.
            spread = _mix(places.astype(np.uint64) + ids.view(np.uint64)).view(np.int64)
            anchors = np.where(repeated, spread, anchors)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[heads]), pa.array(text_codes[heads]), pa.array(starts[heads], pa.int32()),
                 pa.array(np.add.reduceat(strings, heads), pa.int32()), pa.array(anchors[heads]),
                 pa.array(packs[heads]), pa.array(repeated[heads])],
                ["id", "text_code", "start", "strings", "anchor", "pack", "repeated"])

    columns = ["id", "text_code", "text", *(["open"] if unpacked else [])]
    return docs.select(*columns).mapInArrow(find, UNITS)


def _settled(units: DataFrame) -> DataFrame:
    """``id, text_code, repeated, open`` of every text with either: spans of bytes that occur earlier, and spans
    around an anchor that unlike packs share."""
    in_order = Window.partitionBy("anchor").orderBy("pack", "id", "text_code", "start")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.struct("pack", "id", "text_code", "start")
    compared = units.repartition("anchor").select(
        "*", F.lag("pack").over(in_order).alias("pack_before"), F.lag(place).over(in_order).alias("place_before"),
        F.first("pack").over(whole).alias("first_pack"), F.last("pack").over(whole).alias("last_pack"))
    repeated = F.col("repeated") | F.coalesce(
        (F.col("pack_before") == F.col("pack")) & (F.col("place_before") != place), F.lit(False))
    spans = (compared.where(repeated | (F.col("first_pack") != F.col("last_pack")))
             .select("id", "text_code", repeated.alias("repeated"),
                     F.struct("start", (F.col("start") + F.col("strings") + (WINDOW - 1)).alias("stop")).alias("span")))
    return spans.groupBy("id", "text_code").agg(
        F.collect_list(F.when(F.col("repeated"), F.col("span"))).alias("repeated"),
        F.collect_list(F.when(~F.col("repeated"), F.col("span"))).alias("open"))


def _written(frame: DataFrame, name: str) -> DataFrame:
    path = work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _joined(spans: str) -> Column:
    """Sorted spans with those that touch or overlap as one; later spans never stop before earlier ones."""
    first = F.filter(spans, lambda span, i: (i == 0) | (F.get(spans, i - 1)["stop"] < span["start"]))
    last = F.filter(spans, lambda span, i: (i == F.size(spans) - 1) | (F.get(spans, i + 1)["start"] > span["stop"]))
    return F.transform(first, lambda span, i: F.struct(span["start"].alias("start"), F.get(last, i)["stop"].alias("stop")))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` for every row of ``docs``.

    Texts are taken as UTF-8 bytes, in the order of ``doc_id``, NULL ids last.  ``removed`` lists the spans
    (``start, stop``) of bytes covered by any ``WINDOW`` bytes that also start earlier, ``kept`` holds the
    other bytes.  Matches never run from one text into the next.  A NULL text is empty.  Rows that share
    an id are ordered by a checksum of their text; rows alike in both count as one, and all get its result.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    keyed = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id"),
                        F.crc32(text).alias("text_code"), text.alias("text"))
    key = ["id", "text_code"]
    packed = _written(_settled(_units(keyed)), "packs")
    opened = packed.where(F.size("open") > 0).select(*key, "open").withColumnsRenamed({"id": "i", "text_code": "c"})
    single = _settled(_units(keyed.join(
        opened, (F.col("id") == F.col("i")) & (F.col("text_code") == F.col("c"))), unpacked=True))
    spans = _written(packed.select(*key, "repeated").union(single.select(*key, "repeated"))
                     .where(F.size("repeated") > 0).groupBy(*key)
                     .agg(F.array_sort(F.flatten(F.collect_list("repeated"))).alias("spans"))
                     .withColumn("spans", _joined("spans")), "repeated-spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist()):
                edges = [0, *(edge for span in spans for edge in (span["start"], span["stop"])), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), batch.column("removed"), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return keyed.join(spans, key, "left").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text",
        F.coalesce("spans", F.array().cast("array<struct<start: int, stop: int>>")).alias("removed")).mapInArrow(
        remove, f"doc_id {id_type}, n_bytes long, removed array<struct<start: int, stop: int>>, kept binary")


def removal_digests(docs: DataFrame) -> DataFrame:
    """One row per document: its bytes, how many were removed in how many spans, and a digest of the rest."""
    return remove_repeated_passages(docs).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
