"""Prompt building over request tables: blank-text checks, contextual prompt
text, JSON chat request bodies and chat-history context.  Everything is a
Spark expression, so prompts are built where the data lives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakepipe.functions.text import has_text

DEFAULT_CHAT_MODEL = "chat-small-v2"
DEFAULT_MAX_TOKENS = 512


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (resubmitted copies are identical)."""
    return requests.dropDuplicates(["request_id"])


def blank_filter(requests: DataFrame) -> DataFrame:
    """``(request_id, kept)``: kept when the text holds a visible character."""
    return requests.select("request_id", has_text("user_text").alias("kept"))


def context_lines(context: Column) -> Column:
    """'Context:' followed by one '\\nkey: value' line per entry, by key; NULL if empty."""
    entries = F.array_sort(F.map_entries(context))
    lines = F.array_join(F.transform(entries, lambda e: F.concat(
        F.lit("\n"), e["key"], F.lit(": "), F.coalesce(e["value"], F.lit("")))), "")
    return F.when(F.size(context) > 0, F.concat(F.lit("Context:"), lines))


def render_prompt(system: Column, context: Column, message: Column) -> Column:
    """Parts present, joined by blank lines: system text, context, message."""
    return F.concat_ws("\n\n", system, context_lines(context),
                       F.concat(F.lit("Message: "), message))


def rendered_prompts(requests: DataFrame) -> DataFrame:
    return distinct_requests(requests).select(
        "request_id", render_prompt(F.col("system_text"), F.col("context"),
                                    F.col("user_text")).alias("prompt"))


def chat_messages(system: Column, user: Column) -> Column:
    """``array<struct<role, content>>``: optional system message, then the user's."""
    sys_msg = F.when(system.isNotNull(), F.struct(F.lit("system").alias("role"),
                                                 system.alias("content")))
    user_msg = F.struct(F.lit("user").alias("role"), user.alias("content"))
    return F.filter(F.array(sys_msg, user_msg), lambda m: m.isNotNull())


def chat_payload(system: Column, user: Column, max_tokens: Column, temperature: Column,
                 model: str = DEFAULT_CHAT_MODEL) -> Column:
    """JSON request body; ``to_json`` escapes quotes, backslashes and newlines.

    ``temperature`` is left out when NULL (NULL fields are dropped).
    """
    return F.to_json(F.struct(
        F.lit(model).alias("model"),
        chat_messages(system, user).alias("messages"),
        F.coalesce(max_tokens, F.lit(DEFAULT_MAX_TOKENS)).alias("max_tokens"),
        temperature.alias("temperature")))


def payloads(requests: DataFrame, model: str = DEFAULT_CHAT_MODEL) -> DataFrame:
    """``(request_id, status, payload)``; empty or NULL text is ``missing_input``."""
    missing = F.col("user_text").isNull() | (F.col("user_text") == "")
    payload = chat_payload(F.col("system_text"), F.col("user_text"), F.col("max_tokens"),
                           F.col("temperature"), model)
    return distinct_requests(requests).select(
        "request_id",
        F.when(missing, "missing_input").otherwise("ok").alias("status"),
        F.when(~missing, payload).alias("payload"))


def chat_history(requests: DataFrame, turns: DataFrame) -> DataFrame:
    """``(request_id, chat_history, turns_used, query)`` for each request.

    History is the session's turns sent strictly before the request, each
    distinct turn once, by turn number, blank contents skipped, roles
    trimmed and lower-cased, as 'role: content' lines.  Turns are put in order
    once per session; a request takes from its session's list what was sent before it.
    """
    reqs = distinct_requests(requests).select("request_id", "session_id", "created_at",
                                              F.col("user_text").alias("query"))
    line = F.concat(F.lower(F.trim("role")), F.lit(": "), "content")
    sessions = (turns.where(has_text("content")).select("session_id", "turn", "sent_at", line.alias("line")).distinct()
                .join(reqs.select("session_id"), "session_id", "left_semi")
                .groupBy("session_id").agg(F.array_sort(F.collect_list(F.struct("turn", "sent_at", "line"))).alias("turns")))
    before = F.filter(F.coalesce("turns", F.array().cast("array<struct<turn: int, sent_at: timestamp, line: string>>")), lambda t: t["sent_at"] < F.col("created_at"))
    return (reqs.join(sessions, "session_id", "left").withColumn("used", before)
            .select("request_id", F.array_join("used.line", "\n").alias("chat_history"),
                    F.size("used").alias("turns_used"), "query"))
