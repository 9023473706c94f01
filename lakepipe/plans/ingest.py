"""Topic ingest jobs over the ``topic_messages`` table.

The table holds the broker source's envelope columns, so it is read as a
folder topic: the same code path that a Kafka topic takes after the reader.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakepipe.operators.offsets import latest_messages, offset_report, rejected_messages
from lakepipe.session import read_table, work_dir
from lakepipe.sources.topics import TopicSource, decode_ingest, read_topic_stream
from lakepipe.streaming.catalog_sink import fill_table
from lakepipe.streaming.consumer import consume_batch
from lakepipe.streaming.ingest import (CONSOLE_TRIGGER, TABLE_TRIGGER, IngestTarget, drain, with_trigger,
                                       start_dedup_ingest, start_ingest, start_running_kpi)
from lakepipe.streaming.replay_window import start_replay_window_ingest
from lakepipe.tables.versioned import VersionedTable

TOPIC_TABLE = "topic_messages"
# What a broker with many partitions delivered over several reading sessions, all its topics together.
BROKER_TABLE = "broker_feed"
HIGH_VALUE_BOUND = 400000


def topic_source(data_dir: str, table: str = TOPIC_TABLE) -> TopicSource:
    """A topic table of a data folder as a folder topic, be it one file or a folder of files."""
    return TopicSource(path=f"{data_dir.rstrip('/')}/{table}.parquet*")


def new_ingest_target(spark: SparkSession, name: str = "ingest") -> IngestTarget:
    base = work_dir(spark, name)
    return IngestTarget(table=f"{base}/table", rejected=f"{base}/rejected",
                        checkpoint=f"{base}/checkpoint")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic from the earliest offset into the versioned ingest table."""
    target = new_ingest_target(spark)
    drain(lambda trigger: start_ingest(spark, topic_source(data_dir), target, trigger), TABLE_TRIGGER)
    return VersionedTable(spark, target.table).read()


def high_value(rows: DataFrame, bound: int = HIGH_VALUE_BOUND) -> DataFrame:
    """Rows with amount strictly above ``bound``; NULL never matches."""
    return rows.where(F.col("amount") > F.lit(bound))


def high_value_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, then list the records whose amount is above 400,000."""
    return high_value(stream_ingest(spark, data_dir))


def latest_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message at the highest offset of each topic partition."""
    return latest_messages(read_table(spark, data_dir, TOPIC_TABLE))


def ingest_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the ingest table cannot hold faithfully, with the reason.

    Written to their own quarantine table and read back.
    """
    out = work_dir(spark, "ingest-rejects")
    rejected_messages(read_table(spark, data_dir, TOPIC_TABLE)).write.parquet(out)
    return spark.read.parquet(out)


def offset_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: last offset, new messages since marks of -1, replays."""
    return offset_report(read_table(spark, data_dir, TOPIC_TABLE))


def topic_batch_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """First run of the batch consumer: every offset is new."""
    base = work_dir(spark, "landing")
    return consume_batch(spark, read_table(spark, data_dir, TOPIC_TABLE),
                         landing=f"{base}/landing", marks_path=f"{base}/marks",
                         report_path=f"{base}/report")


def stream_ingest_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic with replay protection: one row per message key."""
    base = work_dir(spark, "ingest-dedup")
    query = start_dedup_ingest(spark, topic_source(data_dir), f"{base}/table",
                               f"{base}/marks", f"{base}/checkpoint", trigger=None)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return spark.read.parquet(f"{base}/table").drop("batch")


def stream_decode_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each decoded micro-batch; the shown rows are kept for inspection.

    Each batch is written to its own preview folder and printed from there by the tasks
    that read it, on their own consoles, so no row passes through the driver.  Nothing
    is written to the ingest table.
    """
    base = work_dir(spark, "preview")

    def print_rows(rows: Iterator[Row]) -> None:
        for row in rows:
            print(*row, sep=" | ", file=sys.stderr)

    def show(batch: DataFrame, batch_id: int) -> None:
        # A batch that runs again replaces its own folder.
        shown = f"{base}/rows/batch={batch_id}"
        batch.write.mode("overwrite").parquet(shown)
        print(f"-- batch {batch_id}", file=sys.stderr)
        spark.read.parquet(shown).foreachPartition(print_rows)

    decoded = decode_ingest(read_topic_stream(spark, topic_source(data_dir)))
    writer = (decoded.writeStream.foreachBatch(show).outputMode("append")
              .option("checkpointLocation", f"{base}/checkpoint"))
    drain(lambda trigger: with_trigger(writer, trigger).start(), CONSOLE_TRIGGER)
    return spark.read.parquet(f"{base}/rows").select("id", "name", "address", "amount")


def topic_replay_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the broker's topics with replay protection and a state of 20 offsets a partition."""
    base = work_dir(spark, "replay-window")
    start_replay_window_ingest(spark, topic_source(data_dir, BROKER_TABLE), f"{base}/table", f"{base}/state",
                               f"{base}/checkpoint", trigger=None).awaitTermination()
    return spark.read.parquet(f"{base}/table").drop("batch")


def stream_ingest_kafka(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the broker's topics into a new catalog table and read it by its name."""
    base = work_dir(spark, "branch_ledger")
    table = base.rsplit("/", 1)[-1].replace("-", "_")
    return fill_table(spark, topic_source(data_dir, BROKER_TABLE), table, f"{base}/rejected", f"{base}/checkpoint")


def running_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record count, total and largest amount of the ingested rows, kept current."""
    base = work_dir(spark, "kpi")
    query = start_running_kpi(spark, topic_source(data_dir), f"{base}/totals",
                              f"{base}/checkpoint", trigger=None)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return spark.read.parquet(f"{base}/totals")


# ---------------------------------------------------------------------------
# Cross-check SQL (DuckDB) for the ingest jobs over ``topic_messages``.  It
# states the decode rule independently of Spark's JSON reader: a value that
# is UTF-8 JSON holding an object gives its fields; id and amount only as
# JSON integers within the range of the target width; name and address as
# JSON text, or a JSON number's text.

def decoded_messages_sql(bits: int = 32, table: str = TOPIC_TABLE) -> str:
    lo, hi = (-2 ** 31, 2 ** 31 - 1) if bits == 32 else (-2 ** 63, 2 ** 63 - 1)
    int_type = "INTEGER" if bits == 32 else "BIGINT"

    def whole(field: str) -> str:
        return (f"CASE WHEN json_type(j->'{field}') IN ('BIGINT', 'UBIGINT', 'HUGEINT') "
                f"AND TRY_CAST(j->>'{field}' AS HUGEINT) BETWEEN {lo} AND {hi} "
                f"THEN TRY_CAST(j->>'{field}' AS {int_type}) END")

    def text(field: str) -> str:
        return (f"CASE WHEN json_type(j->'{field}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', "
                f"'HUGEINT', 'DOUBLE') THEN j->>'{field}' END")

    return f"""
WITH src AS (
  SELECT topic, "partition", "offset", "timestamp" AS ts, value, try(decode(value)) AS txt
  FROM {table}
), m AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt)
                      AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS j
  FROM src
), decoded AS (
  SELECT topic, "partition", "offset", ts, value, txt, j,
         {whole('id')} AS id, {text('name')} AS name,
         {text('address')} AS address, {whole('amount')} AS amount
  FROM m
)"""


_FITTING_ROWS = """
SELECT CAST(id AS BIGINT) AS id, name, address, CAST(amount AS BIGINT) AS amount
FROM decoded
WHERE coalesce(length(name) <= 100, true) AND coalesce(length(address) <= 500, true)"""

INGEST_ROWS_SQL = decoded_messages_sql() + _FITTING_ROWS

BROKER_ROWS_SQL = decoded_messages_sql(table=BROKER_TABLE) + _FITTING_ROWS

HIGH_VALUE_RECORDS_SQL = f"SELECT * FROM ({INGEST_ROWS_SQL}) WHERE amount > 400000"

DECODE_PREVIEW_SQL = decoded_messages_sql() + """
SELECT id, name, address, amount FROM decoded"""

RUNNING_KPI_SQL = f"""SELECT count(*) AS records, CAST(sum(amount) AS BIGINT) AS total_amount,
       max(amount) AS max_amount FROM ({INGEST_ROWS_SQL})"""

_DISTINCT_MESSAGES = """
SELECT DISTINCT topic, "partition", "offset", CAST(id AS BIGINT) AS id, name, address,
       CAST(amount AS BIGINT) AS amount
FROM decoded"""

DEDUP_MESSAGES_SQL = decoded_messages_sql() + _DISTINCT_MESSAGES

BROKER_MESSAGES_SQL = decoded_messages_sql(table=BROKER_TABLE) + _DISTINCT_MESSAGES

LANDED_MESSAGES_SQL = decoded_messages_sql(64) + """
SELECT DISTINCT topic, "partition", "offset", id, name, address, amount FROM decoded"""

INCREMENTAL_MESSAGES_SQL = decoded_messages_sql(64) + """
, marks AS (
  SELECT topic, "partition", max("offset") AS mark FROM topic_messages
  WHERE "timestamp" < TIMESTAMPTZ '2026-03-16 00:00:00+00' GROUP BY ALL
)
SELECT DISTINCT d.topic, d."partition", d."offset", d.id, d.name, d.address, d.amount
FROM decoded d LEFT JOIN marks k USING (topic, "partition")
WHERE k.mark IS NULL OR d."offset" > k.mark"""

LATEST_RECORD_SQL = decoded_messages_sql() + """
, last AS (SELECT topic, "partition", max("offset") AS "offset" FROM topic_messages GROUP BY ALL)
SELECT DISTINCT d.topic, d."partition", d."offset", CAST(d.id AS BIGINT) AS id, d.name,
       d.address, CAST(d.amount AS BIGINT) AS amount
FROM decoded d JOIN last USING (topic, "partition", "offset")"""

OFFSET_REPORT_SQL = """
SELECT topic, "partition", max("offset") AS last_offset,
       count(DISTINCT "offset") FILTER (WHERE "offset" > -1) AS new_messages,
       count(*) - count(DISTINCT "offset") AS replays
FROM topic_messages GROUP BY topic, "partition\""""

REJECTED_MESSAGES_SQL = decoded_messages_sql() + """
, r AS (
  SELECT DISTINCT topic, "partition", "offset",
    CASE WHEN j IS NULL THEN 'not_json'
         WHEN (coalesce(json_type(j->'id'), 'NULL') <> 'NULL' AND id IS NULL)
           OR (coalesce(json_type(j->'name'), 'NULL') <> 'NULL' AND name IS NULL)
           OR (coalesce(json_type(j->'address'), 'NULL') <> 'NULL' AND address IS NULL)
           OR (coalesce(json_type(j->'amount'), 'NULL') <> 'NULL' AND amount IS NULL)
           THEN 'bad_field'
         WHEN length(name) > 100 OR length(address) > 500 THEN 'too_long' END AS reason,
    txt AS raw
  FROM decoded
)
SELECT * FROM r WHERE reason IS NOT NULL"""


def ingest_hourly_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly records, total and largest amount of the ingested topic rows,
    by message time, late rows included."""
    from lakepipe.streaming.ingest import read_windowed_kpi, start_windowed_kpi
    base = work_dir(spark, "hourly-kpi")
    query = start_windowed_kpi(spark, topic_source(data_dir), f"{base}/updates",
                               f"{base}/checkpoint", trigger=None)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return read_windowed_kpi(spark, f"{base}/updates")


HOURLY_KPI_SQL = decoded_messages_sql() + """
SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS window_start,
       date_trunc('hour', ts AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS window_end,
       count(*) AS records, CAST(sum(amount) AS BIGINT) AS total_amount, max(amount) AS max_amount
FROM decoded
WHERE coalesce(length(name) <= 100, true) AND coalesce(length(address) <= 500, true)
GROUP BY ALL"""
