"""Generators: ranges, determinism across partition counts, round trips."""

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from lakepipe.operators.limits import head, tail
from lakepipe.sources.flow_csv import parse_flow_lines
from lakepipe.sources.generate import as_csv_lines, flow_records, ingest_records
from lakepipe.sources.topics import decode_ingest, numbered_messages


def test_flow_records_ranges_and_determinism(spark):
    a = flow_records(spark, 3000, seed=7, partitions=3)
    b = flow_records(spark, 3000, seed=7, partitions=5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    r = a.agg(F.min("timestamp"), F.max("timestamp"), F.min("id_uint16"), F.max("id_uint16"),
              F.max("one_or_zero_uint8"), F.max("numeric_uint8"),
              F.max("time_usec_uint64"), F.min(F.length("id_string"))).collect()[0]
    assert r[0] >= "20210101010101" and r[1] <= "20211231235959"
    assert r[2] >= 0 and r[3] <= 65535 and r[4] == 1 and r[5] <= 255
    assert Decimal(2 ** 63) < r[6] <= Decimal(2 ** 64 - 1) and r[7] == 18


def test_flow_csv_round_trip(spark):
    recs = flow_records(spark, 500, seed=3, with_row=True)
    back = parse_flow_lines(as_csv_lines(recs, "gen/flow_0001.csv"), lossless=True)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, recs.drop("_row").collect()))


def test_ingest_records_publish_and_decode(spark):
    recs = ingest_records(spark, 1000, seed=1, partitions=4, with_row=True)
    r = recs.agg(F.min("amount"), F.max("amount"), F.min("id"), F.max("id")).collect()[0]
    assert 1 <= r[0] and r[1] <= 1000000 and 1 <= r[2] and r[3] <= 100099
    assert recs.where(~F.col("address").contains("\n")).count() == 0
    msgs = numbered_messages(recs, "t", 3, at=F.lit(datetime(2026, 3, 2, tzinfo=timezone.utc)))
    per_partition = msgs.groupBy("partition").agg(F.min("offset"), F.max("offset"), F.count("*"))
    for p in per_partition.collect():
        assert p[1] == 0 and p[2] == p[3] - 1  # dense offsets from 0
    decoded = decode_ingest(msgs)
    assert sorted(map(tuple, decoded.collect())) == sorted(map(tuple, recs.drop("_row").collect()))


def test_head_and_tail(spark):
    df = spark.range(100).withColumn("g", F.col("id") % 3)
    assert [r["id"] for r in head(df, 3, ["id"]).collect()] == [0, 1, 2]
    assert [r["id"] for r in tail(df, 2, ["id"]).collect()] == [99, 98]
