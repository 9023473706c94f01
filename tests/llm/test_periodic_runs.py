"""Periodic runs against a plain search, on small made-up texts."""

import random

import pytest

from lakepipe.llm.periodic_runs import collapse, find_runs, periodic_runs, run_digests, word_numbers


def plain_runs(words):
    """Every period tried at every place."""
    periods = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                periods.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in periods.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    """Few different words, often with a periodic stretch."""
    words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randrange(70))]
    if words and rng.random() < 0.6:
        start, period = rng.randrange(len(words)), rng.randrange(1, 9)
        words = [w if i < start + period else words[start + (i - start) % period] for i, w in enumerate(words)]
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(5)
    for _ in range(1500):
        words = made_up_words(rng)
        assert find_runs(word_numbers(words)) == plain_runs(words)


def test_a_text_of_one_repeated_word_takes_no_square_time():
    words = [b"so"] * 300_000
    runs = find_runs(word_numbers(words))
    assert runs == [(0, 300_000, 1)]
    assert collapse(words, runs) == [b"so"]


def test_overlapping_runs_drop_what_any_of_them_repeats():
    words = b"a a a a a a b a a a a a a b a a a a a a b a a a a a a b".split()
    runs = find_runs(word_numbers(words))
    assert runs == plain_runs(words) and len(runs) == 5
    assert collapse(words, runs) == [b"a", b"b"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, "x y " * 4 + "end"), (2, None), (3, " \n\t "), (4, "no run here"), (1, "x y " * 4 + "end"),
            (None, "é é " * 7), (5, "a b c " * 2 + "z " * 6 + "q " * 12)]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'clash' AS runs", "0 AS start")


def test_runs_of_documents(docs):
    got = [(r["doc_id"], [tuple(run) for run in r["runs"]], r["longest"] and tuple(r["longest"]), r["collapsed"])
           for r in periodic_runs(docs).collect()]
    twice = (1, [(0, 8, 2)], (0, 8, 2), "x y end")
    assert sorted(got, key=repr) == sorted([
        twice, twice, (2, [], None, ""), (3, [], None, ""), (4, [], None, "no run here"),
        (None, [(0, 7, 1)], (0, 7, 1), "é é"),
        (5, [(6, 6, 1), (12, 12, 1)], (12, 12, 1), "a b c a b c z q")], key=repr)


def test_digests_of_an_empty_table(docs):
    assert run_digests(docs.where("false")).count() == 0
