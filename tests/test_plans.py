"""Physical-plan shape of the main jobs: no needless shuffles, no Python on
column-only paths, pruned scans, pushed filters."""

import os
import re

from lakepipe.operators.flow_validation import flow_line_problems
from lakepipe.operators.offsets import latest_messages
from lakepipe.sources.flow_csv import parse_flow_lines
from lakepipe.sources.objects import inventory
from lakepipe.sources.topics import to_ingest_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def table(spark, data_dir, name):
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def test_ingest_decode_is_narrow_and_jvm_only(spark, data_dir):
    p = plan(to_ingest_rows(table(spark, data_dir, "topic_messages")))
    assert "Exchange" not in p
    assert not any(n in p for n in PYTHON_NODES)
    assert "from_json" in p


def test_flow_parse_is_narrow_and_jvm_only(spark, data_dir):
    p = plan(parse_flow_lines(table(spark, data_dir, "flow_csv")))
    assert "Exchange" not in p and not any(n in p for n in PYTHON_NODES)
    assert p.count("from_csv(") == 1


def test_validation_parses_each_line_once(spark, data_dir):
    p = plan(flow_line_problems(table(spark, data_dir, "flow_csv")))
    assert p.count("from_csv(") == 1
    assert "Exchange" not in p


def test_listing_never_reads_bodies(spark, data_dir):
    p = plan(inventory(table(spark, data_dir, "store_objects")))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", p).group(1)
    assert "body" not in schema


def test_latest_record_uses_hash_aggregation(spark, data_dir):
    p = plan(latest_messages(table(spark, data_dir, "topic_messages")))
    assert "SortAggregate" not in p
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
