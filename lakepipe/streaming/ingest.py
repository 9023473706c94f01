"""Topic-to-table ingest with Structured Streaming.

The stream is stateless: read the topic, decode each JSON value against the
fixed four-field schema, fit the rows to the ingest table and append each
micro-batch as one commit.  No shuffle is involved, so throughput scales
with topic partitions (Kafka) or files (folder topics).

Exactly-once into the table comes from two pieces: the checkpoint records
consumed offsets, and the sink skips a batch id that is already in the
table's commit log, so a batch replayed after a crash adds nothing twice.
Each batch is decoded and written in a single pass; its row counts come
from a Spark ``Observation`` on that pass rather than a cache or a re-read.
Rows whose text exceeds the table's limits go to a rejected-rows folder
instead of failing the batch.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakepipe.operators.offsets import MARK_SCHEMA, high_water_marks
from lakepipe.sources.topics import (MESSAGE_KEY, TopicSource, decode_ingest,
                                     read_topic_stream, to_ingest_rows,
                                     within_text_limits)
from lakepipe.tables.versioned import VersionedTable

# The ingest table as the producer's consumers declare it.
INGEST_TABLE_COLUMNS = [("id", "bigint"), ("name", "varchar(100)"),
                        ("address", "varchar(500)"), ("amount", "bigint")]
INGEST_TABLE_DDL = ("CREATE TABLE IF NOT EXISTS {table} (id bigint, name varchar(100), "
                    "address varchar(500), amount bigint)")

TABLE_TRIGGER = "30 seconds"
CONSOLE_TRIGGER = "59 seconds"

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass
class IngestTarget:
    """Where the stream writes: the versioned table, its rejected rows and
    the checkpoint of consumed offsets."""
    table: str
    rejected: str
    checkpoint: str


def with_trigger(writer, trigger: str | None):
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def ingest_batch_writer(spark: SparkSession, target: IngestTarget, stream_id: str):
    """The ``foreachBatch`` function: decode, split by length rule, commit."""
    table = VersionedTable(spark, target.table)

    def write(batch: DataFrame, batch_id: int) -> None:
        from pyspark.sql import Observation
        if table.is_committed(stream_id, batch_id):
            return  # a replayed batch that was committed before a crash
        rows = to_ingest_rows(batch).withColumn("_fits", within_text_limits())
        # One pass decodes and writes the storable rows; the observation
        # counts both kinds on the way, so nothing is cached or re-read.
        seen = Observation(f"ingest-batch-{batch_id}")
        observed = rows.observe(seen, F.count(F.when(F.col("_fits"), 1)).alias("ok"),
                                F.count(F.when(~F.col("_fits"), 1)).alias("rejected"))
        folder, _ = table.write_data(observed.where(F.col("_fits")).drop("_fits"),
                                     read_back=False)
        counts = seen.get
        if counts["rejected"]:  # rare: decode the batch again for the rejected rows
            (rows.where(~F.col("_fits")).drop("_fits").withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").parquet(f"{target.rejected}/batch={batch_id}"))
        if counts["ok"]:  # a batch with nothing to store commits nothing
            table.commit_append(folder, counts["ok"], stream_id=stream_id, batch_id=batch_id,
                                statement="stream append")

    return write


def start_ingest(spark: SparkSession, source: TopicSource, target: IngestTarget,
                 trigger: str | None = TABLE_TRIGGER, stream_id: str | None = None) -> StreamingQuery:
    """Start the topic-to-table stream.

    ``trigger=None`` drains what is available and stops (``availableNow``);
    otherwise a processing-time trigger such as ``"30 seconds"``.  The
    stream is identified in the table's log by its checkpoint location, so
    batch ids are only compared within one checkpoint.
    """
    stream_id = stream_id or target.checkpoint
    VersionedTable(spark, target.table).create_if_missing(
        INGEST_TABLE_COLUMNS, statement=INGEST_TABLE_DDL.format(table=target.table))
    stream = read_topic_stream(spark, source)
    writer = (stream.writeStream.foreachBatch(ingest_batch_writer(spark, target, stream_id))
              .option("checkpointLocation", target.checkpoint)
              .outputMode("append"))
    return with_trigger(writer, trigger).start()


def drain(start: Callable[[str | None], StreamingQuery], trigger: str) -> None:
    """Take in everything that a stream's source holds now, then stop.

    ``start`` starts the stream with the trigger it is given.  The first batch runs under the stream's
    own ``trigger``; a second run goes on from the checkpoint without waiting for the clock.
    """
    first = start(trigger)
    while first.isActive and not first.status["message"].startswith("Waiting for"):
        time.sleep(0.02)
    first.stop()
    if first.exception():
        raise first.exception()
    start(None).awaitTermination()


def run_ingest_to_end(spark: SparkSession, source: TopicSource, target: IngestTarget) -> DataFrame:
    """Drain the topic into the table and return the table's current rows."""
    query = start_ingest(spark, source, target, trigger=None)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return VersionedTable(spark, target.table).read()


def start_dedup_ingest(spark: SparkSession, source: TopicSource, table_path: str,
                       marks_path: str, checkpoint: str,
                       trigger: str | None = TABLE_TRIGGER) -> StreamingQuery:
    """Stream with replay protection: each (topic, partition, offset) once.

    Spark keeps the accepted keys as checkpointed streaming state, so messages
    count whatever order their offsets arrive in, and a copy is dropped however
    late it comes.  The state grows with the topic's keys and is therefore kept
    on disk.  Each micro-batch is appended to ``table_path`` under a folder named
    by the batch id (a replayed batch overwrites its own folder and nothing
    else).  The largest offset per partition is saved to ``marks_path`` after
    the data; it tells how far the table has come and rejects nothing.
    """
    from lakepipe.operators.offsets import merge_marks

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = decode_ingest(batch, keep=MESSAGE_KEY)
        rows = rows.select(*MESSAGE_KEY, F.col("id").cast("bigint").alias("id"), "name",
                           "address", F.col("amount").cast("bigint").alias("amount"))
        out = f"{table_path}/batch={batch_id}"
        rows.write.mode("overwrite").parquet(out)
        # Marks come from the written keys (three small columns), so the
        # batch is neither cached nor decoded twice.
        marks = high_water_marks(spark.read.schema("topic string, partition int, offset bigint")
                                 .parquet(out))
        previous_dir = latest_batch_dir(spark, marks_path, below=batch_id)
        if previous_dir:
            marks = merge_marks(spark.read.schema(MARK_SCHEMA).parquet(previous_dir), marks)
        marks.coalesce(1).write.mode("overwrite").parquet(f"{marks_path}/batch={batch_id}")

    writer = (read_topic_stream(spark, source).dropDuplicates(MESSAGE_KEY)
              .writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    with _state_on_disk(spark):
        return with_trigger(writer, trigger).start()


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB instead of executor memory.

    A stream copies the session's settings when it starts.
    """
    before = spark.conf.get(STATE_STORE_KEY)
    spark.conf.set(STATE_STORE_KEY, ROCKSDB_STORE)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE_KEY, before)


def latest_batch_dir(spark: SparkSession, marks_path: str, below: int) -> str | None:
    """Folder of the newest complete output under ``marks_path`` written before batch ``below``."""
    from lakepipe import storage
    done = []
    for name in storage.list_names(spark, marks_path, dirs_only=True):
        if name.startswith("batch="):
            number = int(name.split("=", 1)[1])
            if number < below and storage.exists(spark, f"{marks_path}/{name}/_SUCCESS"):
                done.append(number)
    return f"{marks_path}/batch={max(done)}" if done else None


def start_preview(spark: SparkSession, source: TopicSource, query_name: str,
                  trigger: str | None = CONSOLE_TRIGGER, sink: str = "console") -> StreamingQuery:
    """Show each decoded micro-batch (32-bit fields as sent), no table write.

    ``sink="console"`` prints batches; ``sink="memory"`` keeps them in an
    in-memory table named ``query_name`` for inspection.
    """
    decoded = decode_ingest(read_topic_stream(spark, source))
    writer = (decoded.writeStream.format(sink).queryName(query_name)
              .outputMode("append"))
    if sink == "console":
        writer = writer.option("truncate", False)
    return with_trigger(writer, trigger).start()


def start_running_kpi(spark: SparkSession, source: TopicSource, out_path: str,
                      checkpoint: str, trigger: str | None = TABLE_TRIGGER) -> StreamingQuery:
    """Dashboard totals kept current: records, total and largest amount.

    A streaming aggregate in complete mode; its state is three numbers.  The
    current totals replace the previous ones in ``out_path`` each batch.
    """
    rows = to_ingest_rows(read_topic_stream(spark, source)).where(within_text_limits())
    totals = rows.agg(F.count(F.lit(1)).alias("records"),
                      F.sum("amount").alias("total_amount"),
                      F.max("amount").alias("max_amount"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(out_path)

    writer = (totals.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger).start()


KPI_WINDOW = "1 hour"


def start_windowed_kpi(spark: SparkSession, source: TopicSource, out_path: str,
                       checkpoint: str, window: str = KPI_WINDOW,
                       trigger: str | None = TABLE_TRIGGER) -> StreamingQuery:
    """Per event-time window: records, total and largest amount of ingested rows.

    Every batch writes the counts, sums and maxima of its own rows under its
    batch id (a replayed batch overwrites its own folder), and
    ``read_windowed_kpi`` merges them.  The stream keeps no state and needs no
    watermark, so a row counts however late it arrives.
    """
    rows = (to_ingest_rows(read_topic_stream(spark, source), keep=["timestamp"])
            .where(within_text_limits()))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy(F.window("timestamp", window).alias("w"))
         .agg(F.count(F.lit(1)).alias("records"), F.sum("amount").alias("total_amount"),
              F.max("amount").alias("max_amount"))
         .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                 "records", "total_amount", "max_amount")
         .write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}"))

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def read_windowed_kpi(spark: SparkSession, out_path: str) -> DataFrame:
    """The values of every window, merged over the batches of ``start_windowed_kpi``."""
    return (spark.read.parquet(out_path).groupBy("window_start", "window_end")
            .agg(F.sum("records").alias("records"), F.sum("total_amount").alias("total_amount"),
                 F.max("max_amount").alias("max_amount")))
