"""The training-text operators against plain Python versions, on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakepipe.llm import (byte_bpe, exact_dedup, jaccard_join, licences, mixing, page_text, quality,
                          token_counts, toxicity, warc)
from lakepipe.session import work_dir

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score string, size string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts():
    """Invented texts: empty, blank, NULL, long, repeated, near copies, many scripts."""
    rng = random.Random(7)
    base = [" ".join(rng.choice("ada bo cy dee eve fay gus hal ivy jo kim lou".split()) + str(rng.randrange(90))
                     for _ in range(n)) for n in (1, 2, 3, 12, 40, 90, 400)]
    near = [base[6].replace(" ", "  ", 3), base[6] + " end", base[6].replace("ada", "Ada", 1) + " end more",
            base[5].upper(), base[5] + "\n" + base[5], base[4].rsplit(" ", 1)[0]]
    odd = [None, "", " \n\t ", "x" * 5000, "İstanbul ŉ 日本語 😀 ٣٤ aaaa aaa <|endoftext|> it's", "#$% a | b"]
    return base + near + odd + [base[6], None, base[3]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", f"s{i % 4}" if i % 5 else None, 0, "clash", "clash")
            for i, text in enumerate(made_up_texts())]
    rows += [rows[3], (None, "no id here", None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCUMENT)


def texts_of(frame):
    return Counter((r["doc_id"], r["text"] or "") for r in frame.select("doc_id", "text").collect())


def test_token_counts_equal_the_library(docs):
    tokenizer = Tokenizer.from_file(WORDS)
    got = Counter((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs, WORDS).collect())
    assert got == Counter({(i, len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False).ids)): n
                           for (i, t), n in texts_of(docs).items()})


def test_byte_bpe_equals_the_library_and_decodes(docs):
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                 mergeable_ranks=byte_bpe.read_ranks(RANKS))
    expected = Counter()
    for (i, text), n in texts_of(docs).items():
        ids = b"".join(x.to_bytes(4, "little") for x in encoding.encode_ordinary(text))
        expected[i, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest()] += n
    assert Counter(map(tuple, byte_bpe.round_trip_digests(docs, RANKS).collect())) == expected


def test_prefix_tables_take_appends_and_edits():
    vocabulary, rng = byte_bpe.Vocabulary(byte_bpe.read_ranks(RANKS)), random.Random(3)
    table = byte_bpe.PrefixTable(vocabulary)
    for _ in range(60):
        new = bytes(rng.choice(b"aabenrst") for _ in range(rng.randrange(12)))
        if rng.random() < 0.4:
            table.append(new * 12)
        else:
            start = rng.randrange(len(table.data) + 1)
            table.replace(start, min(len(table.data), start + rng.randrange(9)), new)
        assert table.ids() == byte_bpe.PrefixTable(vocabulary, table.data).ids()


def test_exact_duplicates(docs):
    groups = {}
    for (i, text), n in texts_of(docs).items():
        groups.setdefault(re.sub(exact_dedup.WHITE_SPACE, " ", text), []).extend([i] * n)
    got = exact_dedup.exact_duplicates(docs).collect()
    assert len(got) == docs.count() and sum(r["kept"] for r in got) == len(groups)
    by_digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for row in got:
        ids = by_digest[row["text_sha256"]]
        assert row["group_size"] == len(ids)
        assert row["keep_id"] == min((i for i in ids if i is not None), default=None)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


@pytest.mark.parametrize("width, similarity, grouped", [(3, Fraction(9, 10), True), (5, Fraction(4, 5), False)])
def test_jaccard_components(docs, width, similarity, grouped):
    sets = {}
    for i, text in texts_of(docs.where("doc_id IS NOT NULL")):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        count = max(1, len(words) - width + 1)
        sets[i] = {tuple(words[k:k + width]) for k in range(count)} if words else set()
    smallest = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]) > 0:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    got = jaccard_join.jaccard_components(docs, width, similarity, grouped)
    assert {tuple(r) for r in got.where("doc_id IS NOT NULL").collect()} == {
        (i, len(s), smallest[i]) for i, s in sets.items()}


def test_unlinked_sets_of_a_signature_first_meet_a_few_of_them(spark):
    placed = spark.createDataFrame([(s, i, i, -1) for s in (7, 8) for i in range(300)],
                                   "signature long, set_key long, component long, main long")
    pairs = [tuple(r) for r in jaccard_join._drawn_pairs(placed).collect()]
    assert {i for pair in pairs for i in pair} == set(range(300))
    assert len(pairs) <= 2 * 300 * jaccard_join.DRAWN_PIVOTS


def test_near_duplicates_leave_one_of_each_component(docs):
    found = jaccard_join.jaccard_components(docs, 5, Fraction(4, 5), grouped=False).collect()
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.select("doc_id").collect()) == Counter(
        r["doc_id"] for r in found if r["doc_id"] is None or r["doc_id"] == r["component_id"])


def test_sketches_tell_large_sets_apart(spark):
    shingles = np.random.default_rng(5).integers(0, 2**63, 40_000).astype(np.uint64)
    # 1 and 2 are similar, with sketches of different lengths; 3 and 4 share nothing.
    sets = {1: shingles[:8_100], 2: shingles[:8_300], 3: shingles[10_000:20_000], 4: shingles[20_000:30_000]}
    assert len({len(jaccard_join._sketch(s)) for s in (sets[1], sets[2])}) == 2
    sketched = spark.createDataFrame([(k, len(s), jaccard_join._sketch(s).tolist()) for k, s in sets.items()],
                                     "set_key long, n_shingles long, sketch array<long>")
    sketched = sketched.select("*", *jaccard_join._folded("sketch"))
    pairs = spark.createDataFrame(list(combinations(sets, 2)), "a long, b long")
    assert [tuple(r) for r in jaccard_join._promising(pairs, sketched, Fraction(4, 5)).collect()] == [(1, 2)]


def test_mixing_meets_targets(docs):
    rows = mixing.mix_sizes(docs).collect()
    assert len(rows) == docs.count() and sorted(map(str, rows)) == sorted(map(str, mixing.mix_sizes(docs).collect()))
    assert all(r["taken"] <= 3 * r["size"] and r["target"] <= 3 * r["source_size"] + 1e-6 for r in rows)
    assert mixing.mix_documents(docs).columns == docs.columns


def test_a_long_document_does_not_keep_a_source_from_its_target(spark):
    rows = [(1, "a", 400), (2, "a", 200_000), (3, "b", 10_020)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("row_key", F.col("doc_id"))
    got = {r["doc_id"]: (r["copies"], r["target"]) for r in mixing.count_copies(sized, weights=(6, 1)).collect()}
    assert got[2] == (1, pytest.approx(180_360)) and got[1][0] == 1 and got[3][0] == 3


def test_targets_reshare_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), (None, 90)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert got["a"] == 30 and got["b"] == pytest.approx(380) and got[None] == pytest.approx(190)


def test_archives_read_back_as_written(spark):
    long, tricky = "x" * 1200, "WARC/1.1\r\nWARC-Type: response\r\n\r\nhi\r\n\r\n"
    pages = spark.createDataFrame(
        [(1, "http://a/b c\r\nX: y", long), (2, None, long), (None, "u", long), (4, "u", None), (5, "u", tricky),
         (6, "u", "é\r\n\r\n" * 400), (7, "u", "é\r\n\r\n" * 400), (8, "u", "short"), (9, "u", "short")],
        "page_id long, url string, html string").withColumn("payload", F.lit(1))
    folder = work_dir(spark, "test-archives")
    records = {r["page_id"]: r for r in warc.read_archives(spark, folder, warc.write_archives(pages, folder)).collect()}
    assert {i: r["refers_to"] for i, r in records.items() if r["record_type"] == "revisit"} == {1: 2, None: 2, 6: 7}
    for page in pages.collect():
        data, record = (page["html"] or "").encode(), records[page["page_id"]]
        assert (record["payload_bytes"], record["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert record["payload"] is None or bytes(record["payload"]) == data


def test_licences(spark):
    rows = [(1, "Text.\n released UNDER the mit licence!\nRELEASED under the MIT License."), (2, None), (3, "All rights reserved."),
            (4, "He released the dogs under the bridge."), (5, "\n\n")]
    got = {r["doc_id"]: r["licences"] for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["MIT"], 2: [], 3: ["all-rights-reserved"], 4: [], 5: []}


def test_licences_amid_other_text(spark):
    mit = licences.TEMPLATES["MIT"][2]
    block = f"Copyright 2020 Ana Ruiz\n\n{mit[:94]}\n{mit[94:]}\n" + " ".join(f"More terms {i}." for i in range(90))
    rows = [(1, "Copyright (c) 2024 Acme Corp. All rights reserved."), (2, "Text by Ana Ruiz, released under the MIT License."),
            (3, "This article is licensed under CC BY 4.0."), (4, block), (5, "He reserved all rights of the MIT dogs under the license."),
            (6, "All rights reserved by Acme, but the photos are licensed under CC BY-SA 4.0 since May."),
            (7, "A first line.\nAll rights reserved.\nA last line of this paragraph, which goes on.")]
    got = {r["doc_id"]: (r["n_notices"], r["licences"])
           for r in licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (1, ["all-rights-reserved"]), 2: (1, ["MIT"]), 3: (1, ["CC-BY-4.0"]), 4: (1, ["MIT"]), 5: (0, []),
                   6: (2, ["CC-BY-SA-4.0", "all-rights-reserved"]), 7: (1, ["all-rights-reserved"])}


def test_each_notice_gets_its_own_licence_or_none(spark):
    notices = [(name, text) for name, texts in licences.TEMPLATES.items() for text in texts]
    notices += [(None, "This work is licensed under the GNU General Public License, version 1."),
                (None, "Licensed under CC BY-SA 2.0."), (None, "Licensed under the Apache License, Version 1.1.")]
    rows = [(i, form.format(text)) for i, (_, text) in enumerate(notices) for form in ("{}", "Note: {} Thanks to all.")]
    got = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["licences"]) for r in got) == sorted(
        (i, [name] if name else []) for i, (name, _) in enumerate(notices) for _ in range(2))


def test_quality_rules_are_learned(spark):
    good = [(i, f"This is sentence number {i} of a plain report. " + " ".join(f"w{i}x{k}" for k in range(60)) + ".", 1) for i in range(120)]
    bad = [(i, " ".join(f"w{i}$$ #{k}" for k in range(60)), 0) for i in range(200, 260)]
    rows = spark.createDataFrame(good + bad + [(900, None, None), (901, "a b c d a b c d", 1)], "doc_id long, text string, quality int")
    got = {r["doc_id"]: r for r in quality.quality_verdicts(rows, rows).collect()}
    assert all(got[i]["kept"] for i, _, _ in good) and not any(got[i]["kept"] for i, _, _ in bad)
    assert got[900]["n_words"] == 0 and got[900]["base_failed"] and got[901]["n_repeat_words"] == 8


def test_toxic_texts_score_higher(spark):
    # Made-up texts; the insults are there for the scorer to find.
    rows = [(i, f"you are a pathetic idiot number {i} and a loser" if i % 3 == 0 else f"a quiet walk number {i} by the sea", int(i % 3 == 0))
            for i in range(300)]
    docs = spark.createDataFrame(rows + [(900, None, None)], "doc_id long, text string, toxic int").withColumn("features", F.lit("clash"))
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, docs).collect()}
    assert len(got) == 301 and all(got[i]["predicted"] == toxic for i, _, toxic in rows) and got[900]["predicted"] == 0
    kept = toxicity.drop_toxic(docs, docs)
    assert kept.columns == docs.columns and kept.count() == 201
    assert {r["score"] for r in toxicity.score_toxicity(docs, docs.limit(0)).collect()} == {0.0}


def test_page_text(spark):
    frame = "<title>t</title><div>Site name</div><div>{0} one<br>{0} &amp; two</div><div class='comments'>x</div><p>Legal line"
    pages = spark.createDataFrame(
        [(1, "http://h/a/1", frame.format("red")), (2, "http://h/a/2", frame.format("blue")), (3, None, None), (4, "http://h/a/3", ""),
         (5, "http://h/b", "<nav>Menu</nav><article><h1>Head</h1><p>So<b>me</b>\n text<form>f</form></article><footer>Foot")],
        "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_text.extract_main_text(pages).collect()}
    assert got == {1: "red one red & two", 2: "blue one blue & two", 3: "", 4: "", 5: "Head Some text"}


def test_copies_of_a_page_keep_their_text(spark):
    page = "<div>Site name</div><div>{0} one<br>{0} two</div><p>Legal line"
    pages = spark.createDataFrame(
        [(1, "http://h/a", page.format("red")), (2, "https://h/a", page.format("red")), (3, "http://h/a?page=2", page.format("red")),
         (4, "http://h/b", page.format("blue")), (5, "http://k/a", page.format("red")), (6, "http://k/a#top", page.format("red"))],
        "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_text.extract_main_text(pages).collect()}
    alone = "Site name red one red two Legal line"
    assert got == {1: "red one red two", 2: "red one red two", 3: "red one red two", 4: "blue one blue two", 5: alone, 6: alone}


def test_marked_pages_keep_their_sections_and_main_part():
    page = "<nav>Menu</nav><article><h2 id='sharing-data'>Sharing data</h2><section id='related-work'><p>Others</section><div id='related'>x</div></article>"
    assert page_text.main_lines(page) == ["Sharing data", "Others"]
    assert page_text.main_lines("<p>Top<main><p>Body<article><p>Teaser</article></main>") == ["Body", "Teaser"]


def test_marked_pages_lose_the_menus_that_neighbours_share(spark):
    page = ("<main><div><a href='/'>Home</a> | <a href='/n'>News</a></div><h1><a href='#'>Title</a></h1>"
            "<p>Quoted by both, see <a href='/q'>here</a></p><p>{0} text</p><p><a href='/{0}'>{0} source</a></p></main>")
    pages = spark.createDataFrame([(1, "http://h/a", page.format("red")), (2, "http://h/b", page.format("blue")),
                                   (3, "http://k/a", page.format("red")), (4, "http://h/c", "<p>Quoted by both, see here<p>Own")],
                                  "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in page_text.extract_main_text(pages).collect()}
    text = "Title Quoted by both, see here {0} text {0} source"
    assert got == {1: text.format("red"), 2: text.format("blue"), 3: "Home | News " + text.format("red"), 4: "Own"}


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(5)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(9))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert len(page_text.shared_lines(a, b)) == table[-1][-1]


def test_empty_tables(docs):
    none = docs.limit(0)
    for frame in (exact_dedup.exact_duplicates(none), jaccard_join.jaccard_components(none), mixing.mix_sizes(none),
                  token_counts.count_tokens(none, WORDS), byte_bpe.round_trip_digests(none, RANKS),
                  licences.find_licences(none), toxicity.score_toxicity(none, none.withColumn("toxic", F.lit(1))),
                  quality.quality_verdicts(none, none.withColumn("quality", F.lit(1)))):
        assert frame.count() == 0


def test_byte_bpe_looks_at_a_shared_beginning_once():
    vocabulary, asked = byte_bpe.Vocabulary(byte_bpe.read_ranks(RANKS)), []

    class Asked(dict):
        def get(self, token):
            asked.append(token)
            return super().get(token)

    vocabulary.reachable = Asked(vocabulary.reachable)
    vocabulary.last_tokens = byte_bpe._LastTokens(vocabulary)
    words = [b" unbelievableness" + end for end in (b"qx", b"qz", b"qxqz")]
    first, *others = [(vocabulary.encode(word), len(asked)) for word in words]
    assert others[-1][1] - first[1] < 2 * first[1]
    assert [first[0], *(ids for ids, _ in others)] == [byte_bpe.PrefixTable(vocabulary, word).ids() for word in words]


def test_byte_bpe_takes_a_word_of_megabytes():
    encoder = byte_bpe.Encoder(byte_bpe.read_ranks(RANKS))
    word = "abra" * 600_000
    ids = encoder.encode(word)
    assert encoder.decode(ids) == word.encode()
    # The pattern repeats, so its ids do too.
    assert ids[4000:8000] == encoder.encode(word[:40_000])[4000:8000]
