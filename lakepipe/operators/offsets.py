"""Offset bookkeeping for topic consumers.

Offsets rise per (topic, partition).  A consumer keeps one *mark* per topic
partition, the largest offset it has accepted, and accepts a later message
only if its offset is above that partition's mark.  Marks are tiny (one row
per partition), so joining them to messages is a broadcast join whose size
is checked first; a replayed copy of an offset is dropped by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakepipe.functions.json import message_text, raw_message_fields
from lakepipe.operators.rows import keep_flagged
from lakepipe.sources.topics import (ADDRESS_MAX_CHARS, MESSAGE_KEY,
                                     NAME_MAX_CHARS, decode_ingest)

MARK_SCHEMA = "topic string, partition int, mark bigint"


def high_water_marks(messages: DataFrame) -> DataFrame:
    """``(topic, partition, mark)``: the largest offset of each partition."""
    return messages.groupBy("topic", "partition").agg(F.max("offset").alias("mark"))


def merge_marks(old: DataFrame, new: DataFrame) -> DataFrame:
    """Marks after a run: the larger of the previous and the new mark."""
    return (old.unionByName(new).groupBy("topic", "partition")
            .agg(F.max("mark").alias("mark")))


def _join_marks(messages: DataFrame, marks: DataFrame) -> DataFrame:
    return messages.join(marks, ["topic", "partition"], "left")


def accept_new(messages: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """Messages above their partition's mark, each offset once.

    A partition without a mark accepts every offset.  Replayed copies share
    (topic, partition, offset) and are identical, so any one is kept.
    """
    if marks is not None:
        joined = _join_marks(messages, marks)
        messages = (joined.where(F.col("mark").isNull() | (F.col("offset") > F.col("mark")))
                    .drop("mark"))
    return messages.dropDuplicates(MESSAGE_KEY)


def offset_report(messages: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """``(topic, partition, last_offset, new_messages, replays)`` per partition.

    ``new_messages`` counts distinct offsets above the previous mark (-1 when
    there is none); ``replays`` counts rows beyond the first for an offset.
    Per-offset counts are pre-aggregated, so a hot partition is spread over
    many tasks by its offsets before the per-partition merge.
    """
    per_offset = (messages.groupBy("topic", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("_copies")))
    if marks is not None:
        per_offset = _join_marks(per_offset, marks)
    else:
        per_offset = per_offset.withColumn("mark", F.lit(-1).cast("bigint"))
    mark = F.coalesce(F.col("mark"), F.lit(-1))
    return (per_offset.groupBy("topic", "partition")
            .agg(F.max("offset").alias("last_offset"),
                 F.count(F.when(F.col("offset") > mark, True)).alias("new_messages"),
                 (F.sum("_copies") - F.count(F.lit(1))).alias("replays")))


def latest_messages(messages: DataFrame) -> DataFrame:
    """The message at the largest offset of each topic partition, decoded.

    The largest offset per partition comes from a hash aggregate (one row
    per partition); the messages at those offsets are then picked with a
    semi-join, so no sort or wide shuffle of the topic is
    needed.  Replayed copies are identical, so one is kept.
    """
    marks = high_water_marks(messages)
    last = (messages.join(marks.withColumnRenamed("mark", "offset"), MESSAGE_KEY, "left_semi")
            .select(*MESSAGE_KEY, "value").distinct())
    decoded = decode_ingest(last, keep=["topic", "partition", "offset"])
    return decoded.select("topic", "partition", "offset",
                          F.col("id").cast("bigint").alias("id"), "name", "address",
                          F.col("amount").cast("bigint").alias("amount"))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """``(topic, partition, offset, reason, raw)`` for messages the table cannot hold.

    Reasons, first that applies: ``not_json`` (NULL, invalid UTF-8, malformed,
    followed by other text, or not an object), ``bad_field`` (a present, non-null field that decodes
    to NULL), ``too_long`` (name over 100 or address over 500 characters).
    Replayed copies are identical, so only the few rejected rows are made distinct.
    """
    raw = raw_message_fields(message_text("value"))
    typed = decode_ingest(messages.select(*MESSAGE_KEY, "value", raw.alias("_raw")),
                          keep=[*MESSAGE_KEY, "value", "_raw"])
    r = F.col("_raw")
    not_json = r.isNull() | r["_corrupt"].isNotNull()
    bad_field = F.lit(False)
    for name in ("id", "name", "address", "amount"):
        bad_field = bad_field | (r[name].isNotNull() & F.col(name).isNull())
    too_long = ((F.length("name") > NAME_MAX_CHARS)
                | (F.length("address") > ADDRESS_MAX_CHARS))
    reason = (F.when(not_json, "not_json").when(bad_field, "bad_field")
              .when(too_long, "too_long"))
    flagged = typed.select(*MESSAGE_KEY, reason.alias("reason"),
                           F.col("value").cast("string").alias("raw"),
                           reason.isNotNull().alias("_bad"))
    return keep_flagged(flagged, "_bad").dropDuplicates(MESSAGE_KEY)
