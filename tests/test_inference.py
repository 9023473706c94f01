"""Model calls with stub models defined here: batching, errors, parsing."""

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F
from lakepipe.inference.clients import chat_client_factory
from lakepipe.inference.tasks import (CHURN_LABELS, TICKET_LABELS, first_label, parse_risk,
                                      parse_triage)

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


class EchoClient:
    def complete(self, messages, max_tokens=None, temperature=None, options=None):
        text = messages[-1]["content"]
        if "boom" in text:
            raise RuntimeError("made-up failure for the test")
        return f"{len(messages)}:{text.upper()}:{max_tokens}"


class EchoFactory:
    def __call__(self):
        return EchoClient()


class BrokenFactory:
    def __call__(self):
        raise OSError("no model files")


def frame(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "request_id bigint, text string")


class Lexicon:
    def __call__(self):
        def classify(texts):
            if any("bad-row" in t for t in texts):
                if len(texts) > 1:
                    raise ValueError("batch failed")
                raise ValueError("row failed")
            return [("POSITIVE", 0.876) if "good" in t else ("negative", 0.2) for t in texts]
        return classify


def test_label_matching(spark):
    df = spark.createDataFrame([("Category: roaming.",), ("It is a DATA  speed issue",),
                                ("Roamingly",), (None,), ("High? maybe low",)], "reply string")
    got = [r[0] for r in df.select(first_label(F.col("reply"), TICKET_LABELS)).collect()]
    assert got == ["Roaming", "Data Speed", None, None, None]
    churn = [r[0] for r in df.select(first_label(F.col("reply"), CHURN_LABELS)).collect()]
    assert churn[-1] == "High"


def test_risk_and_triage_parsing(spark):
    df = spark.createDataFrame([("Reason: sim swap today \nrisk: HIGH",), ("Risk: maybe",), (None,)],
                               "reply string")
    risk, reason = parse_risk(F.col("reply"))
    got = [tuple(r) for r in df.select(risk, reason).collect()]
    assert got == [("High", "sim swap today"), (None, None), (None, None)]
    tri = spark.createDataFrame([("Summary: disk full\nClass: infrastructure\nRoot cause: logs\n"
                                  "Remedies: rotate\nand clean",)], "reply string")
    p = parse_triage(F.col("reply"))
    r = tri.select(p["Summary"], p["Class"], p["Root cause"], p["Remedies"]).collect()[0]
    assert tuple(r) == ("disk full", "Infrastructure", "logs", "rotate\nand clean")


def test_http_client_with_fake_transport():
    seen = {}

    def transport(url, headers, body, timeout):
        seen["body"] = json.loads(body)
        seen["auth"] = headers.get("Authorization")
        return 200, json.dumps({"choices": [{"message": {"content": "pong"}}]})

    # made-up endpoint and key for the test
    client = chat_client_factory("https://llm.example/v1/chat/completions", "m1",
                                 api_key="test-key", transport=transport)()
    assert client.complete([{"role": "user", "content": "ping"}], max_tokens=5) == "pong"
    assert seen["body"]["max_tokens"] == 5 and seen["auth"] == "Bearer test-key"


class TriageClient:
    def complete(self, messages, max_tokens=None, temperature=None, options=None):
        system = messages[0]["content"]
        text = messages[-1]["content"]
        if len(text) > 130 or "failed" in text:
            raise ValueError("prompt too long")
        if system.startswith("You analyse service logs"):
            return (f"Summary: {text.count(chr(10))} lines of context\nClass: configuration\n"
                    "Root cause: bad flag\nRemedies: revert")
        return f"{text.count(chr(10)) + 1} items"


class TriageFactory:
    def __call__(self):
        return TriageClient()
