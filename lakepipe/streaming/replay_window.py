"""Replay-protected ingest whose running state stays small, however long a topic runs.

The state holds, for each topic partition, only the offsets just below the highest one
seen.  A message inside that range is checked against the state.  An older one, which comes only when
a reader starts again from an old offset or catches up late, is looked up among the offsets that the
table already holds, so it is stored if it is new and skipped if it is not.

Tables and state are written per batch.  A batch that runs again after a crash reads the state
from before it and replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakepipe.sources.topics import MESSAGE_KEY, TopicSource, read_topic_stream, to_ingest_rows
from lakepipe.streaming.ingest import TABLE_TRIGGER, latest_batch_dir, with_trigger

RETAINED_OFFSETS = 20

STATE_SCHEMA = "topic string, partition int, recent array<bigint>"
STORED_KEYS = "topic string, partition int, offset bigint, batch bigint"


def next_state(previous: DataFrame | None, stored: DataFrame, retained: int) -> DataFrame:
    """``topic, partition, recent``: the stored offsets among the ``retained`` up to each partition's highest."""
    keys = stored.select(*MESSAGE_KEY)
    if previous is not None:
        keys = keys.union(previous.select("topic", "partition", F.explode("recent")))
    highest = keys.groupBy("topic", "partition").agg(F.max("offset").alias("highest"))
    return (keys.join(highest, ["topic", "partition"]).where(F.col("offset") > F.col("highest") - retained)
            .groupBy("topic", "partition").agg(F.collect_set("offset").alias("recent")))


def unseen_messages(messages: DataFrame, state: DataFrame | None, stored: DataFrame | None,
                    retained: int) -> DataFrame:
    """The messages whose (topic, partition, offset) is not stored yet, each once.

    ``stored`` has the keys of all rows in the table.  It is read only when some message is older than the
    state reaches, and then only within those messages' range of offsets.
    """
    once = messages.dropDuplicates(MESSAGE_KEY)
    if state is None:
        return once
    older = F.coalesce(F.col("offset") <= F.array_max("recent") - retained, F.lit(False))
    span = (messages.select(*MESSAGE_KEY).join(state, ["topic", "partition"]).where(older)
            .agg(F.min("offset").alias("least"), F.max("offset").alias("most")).first())
    fresh = (once.join(state, ["topic", "partition"], "left")
             .where(~F.coalesce(F.array_contains("recent", F.col("offset")), F.lit(False))).drop("recent"))
    if span["least"] is None:
        return fresh
    in_range = stored.where(F.col("offset").between(span["least"], span["most"]))
    return fresh.join(in_range.select(*MESSAGE_KEY), MESSAGE_KEY, "left_anti")


def start_replay_window_ingest(spark: SparkSession, source: TopicSource, table_path: str, state_path: str,
                               checkpoint: str, retained: int = RETAINED_OFFSETS,
                               trigger: str | None = TABLE_TRIGGER) -> StreamingQuery:
    """Append every message of ``source`` once to ``table_path``, whatever order its offsets arrive in.

    The result does not depend on ``retained``, on the order of arrival or on how messages are split into
    batches; a larger ``retained`` means fewer look-ups in the table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        before = latest_batch_dir(spark, state_path, below=batch_id)
        state = spark.read.schema(STATE_SCHEMA).parquet(before) if before else None
        stored = (spark.read.schema(STORED_KEYS).parquet(table_path).where(F.col("batch") < batch_id)
                  if before else None)
        out = f"{table_path}/batch={batch_id}"
        (to_ingest_rows(unseen_messages(batch, state, stored, retained), keep=MESSAGE_KEY)
         .write.mode("overwrite").parquet(out))
        written = spark.read.schema(STORED_KEYS).parquet(out)
        next_state(state, written, retained).write.mode("overwrite").parquet(f"{state_path}/batch={batch_id}")

    writer = (read_topic_stream(spark, source).writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()
