"""Runs of words that repeat with a period, such as a sentence said over and over.

A run is a stretch whose words equal those ``period`` places on, at least four periods long,
that no neighbouring word can extend.  It shows as a maximal pair: two places from which the
same words follow (``depth`` of them), with different words before and after.  When their
distance is at most a third of the depth, the pair spans exactly one run.

Maximal pairs come from the tree of LCP intervals over the text's suffix array, built bottom-up.
Each interval lists its places in text order, classed by the word on their left, and only
places of different classes in different child intervals pair up.  For the smallest
period they are neighbours in that order, so it takes one look to each side
and a text of n words takes O(n log n) steps, however often it repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import lakepipe
from lakepipe.session import ship_package

LEAST_WORDS = 6
LEAST_PERIODS = 4
# Six words, or four periods, leave at least this many words that follow both places of a pair.
LEAST_DEPTH = 5


def word_numbers(words: list[bytes]) -> np.ndarray:
    """Equal numbers for equal words: where in the text each first occurs."""
    first: dict[bytes, int] = {}
    return np.fromiter(map(first.setdefault, words, count()), np.int64, len(words))


def repeats_itself(numbers: np.ndarray) -> bool:
    """Whether some ``LEAST_DEPTH`` words may occur twice; never false when they do."""
    if len(numbers) < LEAST_WORDS:
        return False
    spread = (numbers.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    spread ^= spread >> np.uint64(29)
    starts = len(numbers) - LEAST_DEPTH + 1
    total = np.zeros(starts, np.uint64)
    for i in range(LEAST_DEPTH):
        total = total * np.uint64(0xBF58476D1CE4E5B9) + spread[i:i + starts]
    total.sort()
    return bool((total[1:] == total[:-1]).any())


def suffix_array(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of the words that follow them, and how many words each shares with the next."""
    size = len(numbers)
    rank = np.append(np.unique(numbers, return_inverse=True)[1], -1)
    levels = [rank]
    while True:
        width = 1 << (len(levels) - 1)
        ahead = np.full(size, -1)
        ahead[:max(size - width, 0)] = rank[width:size]
        key = rank[:size] * (size + 1) + ahead + 1
        order = np.argsort(key)
        steps = np.concatenate([[0], np.cumsum(key[order[1:]] != key[order[:-1]])])
        rank = np.full(size + 1, -1)
        rank[order] = steps
        if steps[-1] == size - 1:
            break
        levels.append(rank)
    left, right = order[:-1].copy(), order[1:].copy()
    for power in range(len(levels) - 1, -1, -1):
        step = (levels[power][left] == levels[power][right]) << power
        left += step
        right += step
    return order, np.append(left - order[:-1], 0)


def interval_merges(depths: list[int]) -> list[tuple[int, int, int, int]]:
    """The tree of LCP intervals, children first: ``(start, middle, end, depth)`` in suffix order."""
    merges, waiting = [], []
    for i, shared in enumerate(depths):
        start = i
        while waiting and waiting[-1][1] >= max(shared, LEAST_DEPTH):
            earlier, depth = waiting.pop()
            merges.append((earlier, start, i + 1, depth))
            start = earlier
        if shared >= LEAST_DEPTH:
            waiting.append((start, shared))
    return merges


def find_runs(numbers: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and period; periods are the smallest ones."""
    if not repeats_itself(numbers):
        return []
    suffixes, shared = suffix_array(numbers)
    order, left_word = suffixes.tolist(), [-1, *numbers.tolist()]
    rank = np.empty(len(order), np.int64)
    rank[suffixes] = np.arange(len(order))
    rank = rank.tolist()
    before, after = [-1] * len(order), [-1] * len(order)

    def link(places: list[int]) -> None:
        places = sorted(places)
        for a, b in zip([-1, *places], [*places, -1]):
            if a >= 0:
                after[a] = b
            if b >= 0:
                before[b] = a

    periods: dict[tuple[int, int], int] = {}
    linked_to = len(order)
    # Parents first: an interval's list is split into those of its children by taking out the
    # smaller one, and every place taken out still has its neighbours from the other child beside it.
    for start, middle, end, depth in reversed(interval_merges(shared.tolist())):
        if end <= linked_to:
            link(order[start:end])
            linked_to = start
        low, high = (start, middle) if middle - start <= end - middle else (middle, end)
        places = order[low:high]
        for place in places:
            for other in (before[place], after[place]):
                if other < 0 or low <= rank[other] < high or left_word[place] == left_word[other]:
                    continue
                period = abs(place - other)
                if (LEAST_PERIODS - 1) * period <= depth and depth + period >= LEAST_WORDS:
                    run = min(place, other), depth + period
                    periods[run] = min(period, periods.get(run, period))
        for place in places:
            a, b = before[place], after[place]
            if a >= 0:
                after[a] = b
            if b >= 0:
                before[b] = a
        link(places)
    return sorted(((start, length, period) for (start, length), period in periods.items()),
                  key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, longest, collapsed`` for every row of ``docs``.

    ``runs`` lists ``start, length, period`` in words, counted from 0; ``longest`` is the run with
    the most periods (ties: the first one, then the shorter period), NULL without runs;
    ``collapsed`` is the text with each run cut to its first period and single spaces between words.
    NULL and blank texts have no runs and collapse to an empty text.  Repeated rows are kept.
    """
    ship_package(docs.sparkSession, lakepipe)
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def fields(run: tuple[int, int, int]) -> dict[str, int]:
        return dict(zip(("start", "length", "period"), run))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, longest, collapsed = [], [], []
            for text in batch.column("text"):
                words = text.as_py().split()
                runs = find_runs(word_numbers(words))
                found.append([fields(run) for run in runs])
                longest.append(fields(max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2])))
                               if runs else None)
                collapsed.append(b" ".join(collapse(words, runs)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.list_(run_type)), pa.array(longest, run_type),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "longest", "collapsed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    run = "struct<start: long, length: long, period: long>"
    # As bytes, a text splits at exactly the six ASCII white space characters.
    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(
        search, f"doc_id {id_type}, runs array<{run}>, longest {run}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: number of runs, the longest one, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.*",
        F.floor(F.col("longest.length") * 1000 / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
