"""Model tasks over request tables: closed-set classification, fraud risk,
grounded questions, translation, invoice extraction and log triage.

Each task builds its prompt with Spark expressions, calls the caller's chat
model through ``complete_chat`` and parses the reply with Spark
expressions.  Model output is written once by the calling job, so later
reads never call the model again.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakepipe.functions.text import has_text
from lakepipe.inference.calls import CallPolicy, complete_chat
from lakepipe.operators.prompts import chat_messages, distinct_requests

# Closed label sets, in the order a reply is checked against them.
TICKET_LABELS = ["Billing Issue", "Network Coverage", "Data Speed", "Roaming",
                 "Device Issue", "Plan Change", "Other"]
SENTIMENT_LABELS = ["Positive", "Neutral", "Negative"]
CHURN_LABELS = ["High", "Medium", "Low"]
RISK_LEVELS = ["Low", "Medium", "High"]
TRIAGE_CLASSES = ["Infrastructure", "Application", "Configuration"]

# Context fields a fraud assessment reads, in prompt order.
FRAUD_FIELDS = ["tenure", "account_type", "sim_swap", "device_change", "location_change",
                "time_of_activity", "past_fraud"]


def _label_pattern(label: str) -> str:
    words = r"\s+".join(re.escape(w) for w in label.split())
    return r"(?i)(^|[^\p{L}\p{N}])" + words + r"($|[^\p{L}\p{N}])"


def first_label(reply: Column, labels: list[str]) -> Column:
    """The first listed label found in ``reply`` as whole words, case ignored."""
    return F.coalesce(*[F.when(reply.rlike(_label_pattern(lab)), F.lit(lab)) for lab in labels])


def classification_prompt(text: Column, labels: list[str], task: str) -> Column:
    return F.concat(F.lit(f"{task} Answer with exactly one label from this list: "
                          f"{', '.join(labels)}.\n\nText: "), text)


def classify(requests: DataFrame, kind: str, labels: list[str], task: str, make_client,
             policy: CallPolicy = CallPolicy()) -> DataFrame:
    """``(request_id, label, reply)`` for requests of ``kind``.

    Blank text makes no call; a failed call or a reply naming no label gives
    a NULL label.
    """
    reqs = distinct_requests(requests.where(F.col("kind") == kind))
    text = F.col("user_text")
    called = complete_chat(reqs, make_client,
                           chat_messages(F.col("system_text"),
                                         classification_prompt(text, labels, task)),
                           has_text(text), F.col("max_tokens"), F.col("temperature"),
                           policy=policy)
    return called.select("request_id", first_label(F.col("reply"), labels).alias("label"), "reply")


def _context_line(name: str) -> Column:
    return F.concat(F.lit(f"- {name}: "), F.coalesce(F.col("context")[name], F.lit("unknown")))


def risk_prompt() -> Column:
    lines = [_context_line(n) for n in FRAUD_FIELDS]
    return F.concat(
        F.lit("Assess the fraud risk of this transaction from the account details.\n"),
        F.concat_ws("\n", *lines),
        F.lit("\nTransaction: "), F.coalesce(F.col("context")["transaction"], F.col("user_text")),
        F.lit("\n\nReply with two lines:\nRisk: Low, Medium or High\nReason: one sentence"))


def parse_risk(reply: Column) -> tuple[Column, Column]:
    """Risk level and reason from 'Risk:' and 'Reason:' lines, in any order."""
    word = F.initcap(F.regexp_extract(reply, r"(?im)^[ \t]*risk:[ \t]*([A-Za-z]+)", 1))
    risk = F.when(word.isin(*RISK_LEVELS), word)
    reason_raw = F.regexp_extract(reply, r"(?im)^[ \t]*reason:(.*)$", 1)
    has_reason = reply.rlike(r"(?im)^[ \t]*reason:")
    reason = F.when(has_reason, F.trim(reason_raw))
    return risk, reason


def assess_risk(requests: DataFrame, make_client, policy: CallPolicy = CallPolicy()) -> DataFrame:
    """``(request_id, risk, reason)`` for fraud requests."""
    reqs = distinct_requests(requests.where(F.col("kind") == "fraud"))
    called = complete_chat(reqs, make_client, chat_messages(F.col("system_text"), risk_prompt()),
                           has_text("user_text"), F.col("max_tokens"), F.col("temperature"),
                           policy=policy)
    risk, reason = parse_risk(F.col("reply"))
    return called.select("request_id", risk.alias("risk"), reason.alias("reason"))


GROUNDED_MAX_TOKENS = 2048
GROUNDED_TEMPERATURE = 0.0


def grounded_answers(requests: DataFrame, make_client, default_collection: str | None = None,
                     policy: CallPolicy = CallPolicy()) -> DataFrame:
    """``(request_id, collection, answer, error)`` for qa and invoice requests.

    Each question names its document collection (the request's own, else the
    caller's default) and is sent at temperature 0 with at most 2,048 tokens.
    """
    reqs = distinct_requests(requests.where(F.col("kind").isin("qa", "invoice")))
    collection = F.col("context")["collection"]
    chosen = F.coalesce(collection, F.lit(default_collection).cast("string"))
    options = F.struct(chosen.alias("collection"))
    called = complete_chat(reqs.withColumn("_collection", chosen), make_client,
                           chat_messages(F.col("system_text"), F.col("user_text")),
                           has_text("user_text"), F.lit(GROUNDED_MAX_TOKENS),
                           F.lit(GROUNDED_TEMPERATURE), options=options, policy=policy)
    return (called.join(reqs.select("request_id", collection.alias("collection")), "request_id")
            .select("request_id", "collection", F.col("reply").alias("answer"), "error"))


TRANSLATE_INSTRUCTION = ("You are a translator. Translate the user's text into English. "
                         "Reply with the translation only.")


def translate(requests: DataFrame, make_client, instruction: str = TRANSLATE_INSTRUCTION,
              policy: CallPolicy = CallPolicy()) -> DataFrame:
    """``(request_id, source_text, translation, error)`` for translate requests."""
    reqs = distinct_requests(requests.where(F.col("kind") == "translate"))
    called = complete_chat(reqs, make_client, chat_messages(F.lit(instruction), F.col("user_text")),
                           has_text("user_text"), F.col("max_tokens"), F.col("temperature"),
                           policy=policy)
    return (called.join(reqs.select("request_id", F.col("user_text").alias("source_text")),
                        "request_id")
            .select("request_id", "source_text", F.col("reply").alias("translation"), "error"))


INVOICE_FIELDS = ["item", "description", "quantity", "unit", "unit_price", "rebate", "line_total"]
INVOICE_INSTRUCTION = ("Extract every invoice line item. Reply with one line per item, fields "
                       "separated by ' | ' in this order: item | description | quantity | unit | "
                       "unit price | rebate | line total. No header.")


def invoice_lines(requests: DataFrame, make_client, policy: CallPolicy = CallPolicy()) -> DataFrame:
    """One row per extracted invoice line item of each invoice request.

    Numbers are parsed leniently (thousands separators and currency signs
    removed); a reply line without seven fields is not an item.
    """
    reqs = distinct_requests(requests.where(F.col("kind") == "invoice"))
    called = complete_chat(reqs, make_client,
                           chat_messages(F.lit(INVOICE_INSTRUCTION), F.col("user_text")),
                           has_text("user_text"), F.col("max_tokens"), F.col("temperature"),
                           policy=policy)
    lines = called.select("request_id", F.posexplode(F.split(F.coalesce("reply", F.lit("")),
                                                             r"\r?\n")).alias("pos", "line"))
    fields = F.transform(F.split("line", r"\s*\|\s*"), lambda x: F.trim(x))
    items = lines.select("request_id", (F.col("pos") + 1).alias("line_no"),
                         fields.alias("f")).where(F.size("f") == len(INVOICE_FIELDS))

    def num(c: Column) -> Column:
        cleaned = F.regexp_replace(c, r"[^0-9.\-]", "")
        return F.when(cleaned.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), cleaned.try_cast("double"))

    out = [F.col("f")[i] for i in range(len(INVOICE_FIELDS))]
    return items.select("request_id", "line_no",
                        out[0].alias("item"), out[1].alias("description"),
                        num(out[2]).alias("quantity"), out[3].alias("unit"),
                        num(out[4]).alias("unit_price"), num(out[5]).alias("rebate"),
                        num(out[6]).alias("line_total"))


# ----------------------------------------------------------------- log triage
TRIAGE_INSTRUCTION = (
    "You analyse service logs. Reply with four sections:\n"
    "Summary: what happened\n"
    "Class: Infrastructure, Application or Configuration\n"
    "Root cause: the most likely cause\n"
    "Remedies: what to do")
CHUNK_SUMMARY_INSTRUCTION = ("Summarise these service log lines in a few sentences, keeping "
                             "error names, hosts and times.")


def _section(reply: Column, name: str, following: list[str]) -> Column:
    stop = "|".join(re.escape(f) for f in following)
    pattern = rf"(?is)(?:^|\n)[ \t]*{re.escape(name)}:[ \t]*(.*?)(?=\n[ \t]*(?:{stop}):|$)"
    return F.when(reply.rlike(rf"(?im)^[ \t]*{re.escape(name)}:"),
                  F.trim(F.regexp_extract(reply, pattern, 1)))


def parse_triage(reply: Column) -> dict[str, Column]:
    names = ["Summary", "Class", "Root cause", "Remedies"]
    out = {}
    for n in names:
        out[n] = _section(reply, n, [m for m in names if m != n])
    cls_word = F.initcap(F.regexp_extract(reply, r"(?im)^[ \t]*class:[ \t]*([A-Za-z]+)", 1))
    out["Class"] = F.when(cls_word.isin(*TRIAGE_CLASSES), cls_word)
    return out


# No prompt holds more than this many characters of log lines or summaries.
PROMPT_CHARS = 40_000
COMBINE_INSTRUCTION = ("Combine these time-ordered summaries of one service's warning and "
                       "error logs into one summary, keeping error names, hosts and times.")


def _packed(items: DataFrame, group: list[str], prompt_chars: int) -> DataFrame:
    """Join the texts of each group, in the order of ``place``, into blocks of at most ``prompt_chars``.

    ``items`` has ``place`` (an array of numbers that says where a text belongs), ``since`` and ``text``; so has the
    result.  A text longer than half a block is cut and goes on in the next piece; nothing is left out.
    """
    half = prompt_chars // 2
    pieces = F.transform(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / half).cast("int")),
                         lambda i: F.substring(F.col("text"), i * F.lit(half) + F.lit(1), F.lit(half)))
    cut = items.where("text <> ''").select(*group, "place", "since", F.posexplode(pieces).alias("piece", "text"))
    in_order = Window.partitionBy(*group).orderBy("place", "piece")
    # Each piece adds its line end.  A block starts once half a prompt is full, so it ends within the whole.
    before = F.sum(F.length("text") + 1).over(in_order) - F.length("text") - 1
    return (cut.withColumn("block", F.floor(before / half)).groupBy(*group, "block")
            .agg(F.min("since").alias("since"), F.min(F.struct("place", "piece")).alias("first"),
                 F.array_sort(F.collect_list(F.struct("place", "piece", "text"))).alias("texts"))
            .select(*group, "since", F.array_append("first.place", F.col("first.piece").cast("long")).alias("place"),
                    F.array_join("texts.text", "\n").alias("text")))


def _answered(blocks: DataFrame, instruction: str, make_client, policy: CallPolicy, out: str) -> DataFrame:
    """``blocks`` with the model's reply in place of their ``text``, written once to ``out`` and read back."""
    keyed = blocks.withColumn("request_id", F.xxhash64("source", "place"))
    called = complete_chat(keyed, make_client, chat_messages(F.lit(instruction), F.col("text")), F.lit(True), policy=policy)
    reply = F.coalesce("reply", F.concat(F.lit("(summary failed: "), "error", F.lit(")")))
    (keyed.drop("text").join(called, "request_id").select("source", "place", "since", reply.alias("text"))
     .write.mode("overwrite").parquet(out))
    return blocks.sparkSession.read.parquet(out)


def triage_logs(logs: DataFrame, make_client, work: str, policy: CallPolicy = CallPolicy(),
                prompt_chars: int = PROMPT_CHARS) -> DataFrame:
    """``(source, log_lines, summary, class, root_cause, remedies)`` per source.

    Repeated rows count once; only ERROR and WARN lines (any case) are used,
    in time order.  No prompt holds more than ``prompt_chars`` characters of them:

    1. The lines of one source and hour are summarised in blocks of that size, so a busy source is
       spread over many blocks and tasks.
    2. A source's summaries are joined into blocks again and summarised, as often as it takes until
       each source fits into one.
    3. That one is triaged: Summary, Class, Root cause and Remedies.

    Each level's model output is written once under ``work``.  Sources
    without such lines get NULL model fields and no call.
    """
    lines = (logs.where(F.upper(F.trim("level")).isin("ERROR", "WARN"))
             .select("source", "ts", "level", "message").distinct())
    counts = lines.groupBy("source").agg(F.count(F.lit(1)).alias("log_lines"))
    written = F.concat_ws(" ", F.date_format("ts", "yyyy-MM-dd HH:mm:ss"), "level", "message")
    items = lines.select("source", F.date_trunc("hour", "ts").alias("hour"), F.col("ts").alias("since"),
                         F.array(F.unix_micros("ts"), F.xxhash64("level", "message")).alias("place"), written.alias("text"))
    blocks = _packed(items, ["source", "hour"], prompt_chars).drop("hour")
    level, size = 0, None
    summaries = _answered(blocks, CHUNK_SUMMARY_INSTRUCTION, make_client, policy, f"{work}/level-0")
    while True:
        dated = F.concat(F.date_format("since", "yyyy-MM-dd HH:mm"), F.lit(": "), "text")
        packed = _packed(summaries.withColumn("text", dated), ["source"], prompt_chars)
        blocks, sources = packed.agg(F.count("*"), F.count_distinct("source")).first()
        if blocks == sources:
            break
        if size is not None and blocks >= size:
            raise ValueError("the model's summaries are no shorter than what they summarise")
        level, size = level + 1, blocks
        summaries = _answered(packed, COMBINE_INSTRUCTION, make_client, policy, f"{work}/level-{level}")
    prompts = packed.withColumn("text", F.concat(F.lit("Context:\n"), "text", F.lit("\n\nQuery: triage these logs")))
    final = _answered(prompts, TRIAGE_INSTRUCTION, make_client, policy, f"{work}/triage")
    parsed = parse_triage(F.col("text"))
    model_fields = final.select("source", parsed["Summary"].alias("summary"),
                                parsed["Class"].alias("class"),
                                parsed["Root cause"].alias("root_cause"),
                                parsed["Remedies"].alias("remedies"))
    return (logs.select("source").distinct().join(counts, "source", "left").join(model_fields, "source", "left")
            .select("source", F.coalesce("log_lines", F.lit(0)).alias("log_lines"),
                    "summary", "class", "root_cause", "remedies"))
