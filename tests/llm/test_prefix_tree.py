"""The tree of shared beginnings against one built from lists, on small made-up chats."""

import hashlib
import random
from collections import Counter, defaultdict

from lakepipe.llm.prefix_tree import prefix_tree

TURN = "conv_id long, turn int, role string, text string"


def plain_tree(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, said in conversations.items():
        for depth in range(len(said) + 1):
            members[said[:depth]].append(conv_id)
        ends[said].append(conv_id)
    children, leaves, saved = Counter(path[:-1] for path in members if path), Counter(), Counter()
    for path, ids in members.items():
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(ids) - 1) * len(path[-1][1].split()) if path else 0
            leaves[path[:depth]] += not children[path]
    return Counter((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), children[path],
                    leaves[path], saved[path],
                    hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest())
                   for path, ids in members.items())


def test_tree_equals_a_plain_one(spark):
    rng, chats = random.Random(11), {}
    for conv_id in range(150):  # invented chats that part at every depth, within blocks and between them
        lender = chats.get(rng.randrange(conv_id + 1), ())
        chats[conv_id * 3] = lender[:rng.randrange(14)] + tuple(
            (rng.choice(["user", "assistant", ""]), rng.choice(["", "so it is", "no", "yes yes"]))
            for _ in range(rng.choice([0, 0, 1, 2, 9])))
    turns = [(c, i, *said) for c, chat in chats.items() for i, said in enumerate(chat)]
    rng.shuffle(turns)
    got = prefix_tree(spark.createDataFrame(turns, TURN).selectExpr("*", "0 AS depth", "'clash' AS words"),
                      spark.createDataFrame([(c,) for c in chats], "conv_id long"))
    assert Counter(map(tuple, got.collect())) == plain_tree(chats)


def test_nulls_and_copies(spark):
    turns = [(1, None, None, None), (1, 0, "user", "hi"), (2, 5, "", ""), (2, 7, "user", "hi"), (2, 7, "user", "hi"),
             (None, 0, "user", "nobody's turn")]
    assert Counter(map(tuple, prefix_tree(spark.createDataFrame(turns, TURN)).collect())) == plain_tree(
        {1: (("", ""), ("user", "hi")), 2: (("", ""), ("user", "hi"), ("user", "hi"))})


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], TURN)).count() == 0
