"""Cases in which a job could lose, double or expose data."""

from datetime import datetime, timezone

import pytest

from lakepipe.operators.offsets import high_water_marks
from lakepipe.plans import ingest
from lakepipe.session import work_dir
from lakepipe.sources.catalog import declare_external_table
from lakepipe.streaming.consumer import consume_batch


def test_topic_table_may_be_a_folder_of_files(spark, data_dir):
    folder = work_dir(spark, "topic-folder")
    messages = spark.read.parquet(f"{data_dir}/topic_messages.parquet")
    messages.repartition(4).write.parquet(f"{folder}/topic_messages.parquet")
    rows = ingest.stream_ingest(spark, folder)
    assert rows.count() == ingest.stream_ingest(spark, data_dir).count() > 0


def test_external_declaration_spares_managed_tables(spark):
    spark.range(3).write.mode("overwrite").saveAsTable("kept_numbers")
    with pytest.raises(ValueError):
        declare_external_table(spark, "kept_numbers", work_dir(spark, "other"), "id bigint")
    assert spark.table("kept_numbers").count() == 3
    spark.sql("DROP TABLE kept_numbers")


def test_consumer_run_without_new_messages_is_empty(spark, data_dir):
    base = work_dir(spark, "consumer")
    messages = spark.read.parquet(f"{data_dir}/topic_messages.parquet")
    first = consume_batch(spark, messages, f"{base}/rows", f"{base}/marks",
                          run_time=datetime(2026, 3, 2, tzinfo=timezone.utc))
    again = consume_batch(spark, messages, f"{base}/rows", f"{base}/marks",
                          run_time=datetime(2026, 3, 3, tzinfo=timezone.utc))
    assert first.count() > 0 and again.count() == 0 and again.columns == first.columns
    assert high_water_marks(messages).count() > 0
