"""Topic to a named catalog table that other queries read while it grows.

Spark's file sink records which files each batch committed, and readers of the table follow that
record, so a batch that runs again after a crash shows once.  Only this stream may write to the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakepipe.sources.topics import TopicSource, read_topic_stream, to_ingest_rows, within_text_limits
from lakepipe.streaming.ingest import INGEST_TABLE_DDL, TABLE_TRIGGER, drain, with_trigger


def start_table_stream(spark: SparkSession, source: TopicSource, table: str, checkpoint: str,
                       trigger: str | None = TABLE_TRIGGER) -> StreamingQuery:
    """Append the topic's records to the catalog table ``table``, created if missing.

    ``source`` names broker servers, topics and security options.  Messages that cannot be decoded give rows
    of NULLs; rows with text beyond the table's limits are left to ``start_rejects_stream``.
    """
    spark.sql(INGEST_TABLE_DDL.format(table=table) + " USING parquet")
    rows = to_ingest_rows(read_topic_stream(spark, source)).where(within_text_limits())
    return with_trigger(rows.writeStream.option("checkpointLocation", checkpoint), trigger).toTable(table)


def start_rejects_stream(spark: SparkSession, source: TopicSource, folder: str, checkpoint: str,
                         trigger: str | None = TABLE_TRIGGER) -> StreamingQuery:
    """Write the topic's records that do not fit the table to Parquet files in ``folder``."""
    rows = to_ingest_rows(read_topic_stream(spark, source)).where(~within_text_limits())
    return with_trigger(rows.writeStream.format("parquet").option("checkpointLocation", checkpoint), trigger).start(folder)


def fill_table(spark: SparkSession, source: TopicSource, table: str, rejected: str, checkpoint: str) -> DataFrame:
    """Bring ``table`` and its rejected rows up to what the topic holds now, and read the table by its name."""
    drain(lambda trigger: start_table_stream(spark, source, table, f"{checkpoint}/table", trigger), TABLE_TRIGGER)
    start_rejects_stream(spark, source, rejected, f"{checkpoint}/rejected", None).awaitTermination()
    spark.catalog.refreshTable(table)
    return spark.table(table)
