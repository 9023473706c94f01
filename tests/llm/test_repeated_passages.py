"""Removal of repeated passages against a plain scan over made-up texts."""

import random

from lakepipe.llm.repeated_passages import WINDOW, removal_digests, remove_repeated_passages


def plain_removal(rows):
    """``(doc_id, kept, removed)`` from a scan over all strings in order."""
    seen, out = set(), []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = set()
        for start in range(len(data) - WINDOW + 1):
            string = data[start:start + WINDOW]
            if string in seen:
                gone.update(range(start, start + WINDOW))
            seen.add(string)
        starts = [i for i in sorted(gone) if i - 1 not in gone]
        stops = [i + 1 for i in sorted(gone) if i + 1 not in gone]
        out.append((doc_id, bytes(b for i, b in enumerate(data) if i not in gone), list(zip(starts, stops))))
    return sorted(out, key=repr)


def result(docs):
    return sorted(((r["doc_id"], bytes(r["kept"]), [tuple(s) for s in r["removed"]])
                   for r in remove_repeated_passages(docs).collect()), key=repr)


def made_up_texts(rng):
    """Invented texts that share passages just under, at and over the limit, whole and overlapping."""
    def noise(n):
        return "".join(rng.choice("abcdefgh é") for _ in range(n))

    shared = [noise(n) for n in (98, 99, 100, 101, 140, 700)]
    texts = [noise(40) + rng.choice(shared)[rng.randrange(3):] + noise(rng.randrange(60)) + rng.choice(shared)
             for _ in range(60)]
    return texts + [shared[5], shared[5], "x" * 1500, "yx" + "x" * 300, "ab" * 400, "", None, "short", shared[4] * 3]


def test_removal_equals_a_plain_scan(spark):
    rows = list(enumerate(made_up_texts(random.Random(2))))
    shuffled = random.Random(3).sample(rows, len(rows))
    docs = spark.createDataFrame(shuffled, "doc_id long, text string").selectExpr("*", "'clash' AS start", "1 AS id")
    assert result(docs.repartition(7)) == plain_removal(rows)


def test_long_texts_are_hashed_in_pieces(spark):
    rng = random.Random(4)
    passage = "".join(rng.choice("klmnop ") for _ in range(900_000))
    rows = [(1, passage), (2, "new words " + passage[5:]), (3, passage[:400_000] + "!" + passage[400_050:])]
    got = {r["doc_id"]: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert bytes(got[1]["kept"]).decode() == passage
    assert bytes(got[2]["kept"]) == b"new words "
    assert bytes(got[3]["kept"]) == b"!"


def test_nulls_copies_and_empty_tables(spark):
    passage = "one passage of more than a hundred bytes that several rows hold, whatever their ids may happen to be, again"
    rows = [(None, passage), (4, passage), (4, passage), (9, None), (9, "a " + passage)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    assert result(docs) == sorted([
        (None, b"", [(0, len(passage))]), (4, passage.encode(), []), (4, passage.encode(), []), (9, b"", []),
        (9, b"a ", [(2, 2 + len(passage))])], key=repr)
    assert removal_digests(docs.where("false")).count() == 0
