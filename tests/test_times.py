"""Time parsing reads wall times as UTC under any session time zone."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from lakepipe.functions.times import compact_utc_time, layout_utc_time


def epoch(*parts):
    return int(datetime(*parts, tzinfo=timezone.utc).timestamp())


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_parsing_is_zone_independent(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [("2026-03-08 01:36:00",), ("2026-03-08T01:36:00Z",), ("03/08/2026 01:36:00 PM",),
             ("03/08/2026 12:05:00 AM",), ("2026-02-30 00:00:00",), ("13/08/2026 01:36:00 PM",),
             ("2026-03-08 24:00:00",), ("n/a",), (None,)], "t string")
        got = [r[0] for r in df.select(F.unix_timestamp(layout_utc_time(F.col("t")))).collect()]
        assert got == [epoch(2026, 3, 8, 1, 36), epoch(2026, 3, 8, 1, 36),
                       epoch(2026, 3, 8, 13, 36), epoch(2026, 3, 8, 0, 5)] + [None] * 5
        flows = spark.createDataFrame([("20211231235959",), ("20210231010101",),
                                       ("20210101010160",), ("2021010101010",), (None,)], "t string")
        got = [r[0] for r in flows.select(F.unix_timestamp(compact_utc_time(F.col("t")))).collect()]
        assert got == [epoch(2021, 12, 31, 23, 59, 59), None, None, None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
