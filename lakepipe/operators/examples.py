"""Worked examples for prompts: earlier requests of the same kind with the answers they got."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakepipe.functions.text import has_text
from lakepipe.operators.prompts import distinct_requests
from lakepipe.operators.replies import reply_answer

EXAMPLES = 3
BLOCK_MINUTES = 60

# Kinds of request whose prompts take examples, and the instruction that others get.
EXAMPLE_KINDS = ("ticket", "sentiment", "churn")
INSTRUCTIONS = {"support": "You are a customer support agent.", "network": "Analyze the situation step by step."}


def answered_requests(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """``request_id, kind, at, example``: requests with text whose last attempt brought an answer, when it came."""
    last = replies.groupBy("request_id").agg(F.max("attempt").alias("attempt"))
    answers = (replies.where("status_code = 200").join(last, ["request_id", "attempt"])
               .select("request_id", F.col("received_at").alias("at"), reply_answer(F.col("body")).alias("answer"))
               .where("answer IS NOT NULL"))
    example = F.concat(F.lit("Message: "), "user_text", F.lit("\nAnswer: "), "answer")
    return (requests.where(F.col("kind").isin(*EXAMPLE_KINDS) & has_text("user_text")).join(answers, "request_id")
            .select("request_id", "kind", "at", example.alias("example")))


def latest_before(requests: DataFrame, examples: DataFrame, wanted: int = EXAMPLES,
                  block_minutes: int = BLOCK_MINUTES) -> DataFrame:
    """``request_id, chosen``: for each request (``request_id, kind, at``) the ids of the ``wanted`` latest examples
    of its kind from strictly before ``at``, latest last, itself left out.

    Time is cut into blocks.  What a request takes from its own block is found by sorting the block;
    what it takes from earlier ones comes from a list of each block's latest examples, so neither a pairing of
    requests with examples nor a sort of a whole kind is needed.
    """
    ref = F.struct("at", F.col("request_id").alias("id"))
    block = F.floor(F.unix_micros("at") / (block_minutes * 60_000_000))
    keep = wanted + 1  # one may be the request itself
    # At one moment requests come first, so that they see only what came before it.
    in_block = Window.partitionBy("kind", "block").orderBy("at", F.col("asks").desc(), "request_id")
    events = (requests.select("request_id", "kind", "at", F.lit(True).alias("asks"))
              .unionByName(examples.select("request_id", "kind", "at", F.lit(False).alias("asks")))
              .withColumn("block", block)
              .withColumn("number", F.count(F.when(~F.col("asks"), 1)).over(in_block.rowsBetween(
                  Window.unboundedPreceding, Window.currentRow))))
    # Examples by their number in the block: those up to a request's own number came before it.
    by_number = Window.partitionBy("kind", "block").orderBy("number").rangeBetween(1 - keep, Window.currentRow)
    seen = events.withColumn("recent", F.collect_list(F.when(~F.col("asks"), ref)).over(by_number))

    ends = seen.groupBy("kind", "block").agg(F.max_by("recent", "number").alias("recent"))
    blocks = Window.partitionBy("kind").orderBy("block")
    filled = ends.where(F.size("recent") > 0).withColumn(
        "upto", F.flatten(F.collect_list("recent").over(blocks.rowsBetween(1 - keep, Window.currentRow))))
    carried = (ends.join(filled.select("kind", "block", "upto"), ["kind", "block"], "left")
               .select("kind", "block", F.last("upto", ignorenulls=True).over(
                   blocks.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier")))
    nothing = F.array().cast("array<struct<at: timestamp, id: bigint>>")
    candidates = F.filter(F.concat(F.coalesce("earlier", nothing), "recent"), lambda e: e["id"] != F.col("request_id"))
    return (seen.where("asks").join(carried, ["kind", "block"])
            .select("request_id", F.array_sort(candidates).alias("found"))
            .select("request_id", F.transform(F.slice("found", F.greatest(F.size("found") - wanted + 1, F.lit(1)), wanted),
                                              lambda e: e["id"]).alias("chosen")))


def guided_prompts(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """``request_id, prompt, examples``: each request in the style that its kind needs.

    A prompt joins, by blank lines, the system text, the kind's instruction or its latest worked examples, and the
    message; what is NULL or empty is left out.  A request with none of them has an empty prompt.
    """
    asked = distinct_requests(requests)
    answered = answered_requests(asked, replies)
    chosen = latest_before(asked.where(F.col("kind").isin(*EXAMPLE_KINDS))
                           .select("request_id", "kind", F.col("created_at").alias("at")), answered)
    parts = (chosen.select("request_id", F.posexplode("chosen").alias("place", "example_id"))
             .join(answered.select(F.col("request_id").alias("example_id"), "example"), "example_id")
             .groupBy("request_id").agg(F.array_sort(F.collect_list(F.struct("place", "example"))).alias("parts")))
    instruction = F.lit(None).cast("string")
    for kind, text in INSTRUCTIONS.items():
        instruction = F.when(F.col("kind") == kind, text).otherwise(instruction)
    # concat_ws leaves out NULL parts.
    prompt = F.concat_ws("\n\n", F.nullif("system_text", F.lit("")), instruction, F.col("parts.example"),
                         F.concat(F.lit("Message: "), F.nullif("user_text", F.lit(""))))
    return asked.join(parts, "request_id", "left").select(
        "request_id", prompt.alias("prompt"), F.coalesce(F.size(F.col("parts")), F.lit(0)).alias("examples"))
