"""Prompt text, JSON payloads and chat history on requests built here."""

import json
import random
from datetime import datetime, timedelta, timezone

from lakepipe.operators.examples import latest_before
from lakepipe.operators.prompts import blank_filter, chat_history, payloads, rendered_prompts

T0 = datetime(2026, 3, 2, 12, tzinfo=timezone.utc)
REQ = ("request_id bigint, session_id bigint, kind string, system_text string, user_text string, "
       "context map<string,string>, max_tokens int, temperature double, created_at timestamp")


def reqs(spark, rows):
    return spark.createDataFrame(rows, REQ)


def test_blank_filter_unicode_space(spark):
    df = reqs(spark, [(1, 1, "k", None, " \t\n 　", None, None, None, T0),
                      (2, 1, "k", None, None, None, None, None, T0),
                      (3, 1, "k", None, "", None, None, None, T0),
                      (4, 1, "k", None, " x ", None, None, None, T0)])
    assert {r["request_id"]: r["kept"] for r in blank_filter(df).collect()} == {
        1: False, 2: False, 3: False, 4: True}


def test_render_parts(spark):
    df = reqs(spark, [(1, 1, "k", "Sys", "Hi", {"b": "2", "a": "1"}, None, None, T0),
                      (2, 1, "k", None, None, {}, None, None, T0)])
    got = {r["request_id"]: r["prompt"] for r in rendered_prompts(df).collect()}
    assert got == {1: "Sys\n\nContext:\na: 1\nb: 2\n\nMessage: Hi", 2: ""}


def test_payload_round_trip(spark):
    # made-up request text with quotes, backslashes, newlines and emoji
    text = 'Say "hi" \\ then\nbye 😀'
    df = reqs(spark, [(1, 1, "k", "be brief", text, None, None, 0.2, T0),
                      (2, 1, "k", None, "", None, 9, None, T0)])
    got = {r["request_id"]: r for r in payloads(df).collect()}
    body = json.loads(got[1]["payload"])
    assert body["model"] == "chat-small-v2" and body["max_tokens"] == 512
    assert body["temperature"] == 0.2
    assert body["messages"] == [{"role": "system", "content": "be brief"},
                                {"role": "user", "content": text}]
    assert got[2]["status"] == "missing_input" and got[2]["payload"] is None


def test_history_before_request(spark):
    turns = spark.createDataFrame(
        [(1, 0, " User", "hello", datetime(2026, 3, 2, 10, tzinfo=timezone.utc)),
         (1, 0, " User", "hello", datetime(2026, 3, 2, 10, tzinfo=timezone.utc)),
         (1, 1, "assistant", "  ", datetime(2026, 3, 2, 10, 1, tzinfo=timezone.utc)),
         (1, 2, "ASSISTANT", "hi!", datetime(2026, 3, 2, 10, 2, tzinfo=timezone.utc)),
         (1, 3, "user", "later", datetime(2026, 3, 2, 13, tzinfo=timezone.utc))],
        "session_id bigint, turn int, role string, content string, sent_at timestamp")
    df = reqs(spark, [(9, 1, "k", None, "q?", None, None, None, T0),
                      (8, 2, "k", None, None, None, None, None, T0)])
    got = {r["request_id"]: tuple(r)[1:] for r in chat_history(df, turns).collect()}
    assert got == {9: ("user: hello\nassistant: hi!", 2, "q?"), 8: ("", 0, None)}


def test_latest_examples_equal_a_plain_search(spark):
    rng = random.Random(8)

    def moment():
        return datetime(2026, 3, 2, tzinfo=timezone.utc) + timedelta(minutes=rng.randrange(400))

    asked = [(i, rng.choice("ab"), moment()) for i in range(250)]
    known = [(i, kind, at if rng.random() < 0.3 else moment()) for i, kind, at in asked if rng.random() < 0.5]
    schema = "request_id long, kind string, at timestamp"
    expected = {i: [e for _, e in sorted((t, e) for e, k, t in known if k == kind and t < at and e != i)[-3:]]
                for i, kind, at in asked}
    for minutes in (1, 45, 10_000):
        got = latest_before(spark.createDataFrame(asked, schema), spark.createDataFrame(known, schema), 3, minutes)
        assert {r["request_id"]: r["chosen"] for r in got.collect()} == expected
