"""Streaming ingest: restart from the checkpoint, replay protection, KPIs."""

from datetime import datetime, timezone

import pytest

from lakepipe.plans.ingest import stream_decode_preview
from lakepipe.sources.topics import TOPIC_SCHEMA, TopicSource
from lakepipe.streaming.catalog_sink import fill_table
from lakepipe.streaming.ingest import (IngestTarget, latest_batch_dir, run_ingest_to_end, start_dedup_ingest,
                                       start_running_kpi)
from lakepipe.streaming.replay_window import start_replay_window_ingest

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def write_topic(spark, folder, values, start=0, partition=0):
    rows = [(None, v.encode("utf-8"), "t", partition, start + i, T0, 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(folder)


def target(base):
    return IngestTarget(f"{base}/table", f"{base}/rejected", f"{base}/checkpoint")


def test_over_length_rows_go_to_rejected(spark, scratch):
    source = TopicSource(path=f"{scratch}/topic/*")
    write_topic(spark, f"{scratch}/topic/a", ['{"id":1,"name":"%s"}' % ("x" * 101), '{"id":2}'])
    t = target(scratch)
    rows = run_ingest_to_end(spark, source, t).collect()
    assert [r["id"] for r in rows] == [2]
    assert spark.read.parquet(t.rejected).count() == 1


def test_dedup_across_batches(spark, scratch):
    source = TopicSource(path=f"{scratch}/topic/*", max_files_per_trigger=1)
    write_topic(spark, f"{scratch}/topic/a", ['{"id":1}', '{"id":2}'])
    write_topic(spark, f"{scratch}/topic/b", ['{"id":2}', '{"id":3}'], start=1)
    q = start_dedup_ingest(spark, source, f"{scratch}/out", f"{scratch}/marks",
                           f"{scratch}/checkpoint", trigger=None)
    q.awaitTermination()
    got = sorted((r["offset"], r["id"]) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [(0, 1), (1, 2), (2, 3)]


def test_dedup_keeps_first_deliveries_out_of_offset_order(spark, scratch):
    source = TopicSource(path=f"{scratch}/topic/*", max_files_per_trigger=1)
    write_topic(spark, f"{scratch}/topic/a", ['{"id":5}', '{"id":6}'], start=5)
    for name in ("b", "c"):  # lower offsets later, then once more
        write_topic(spark, f"{scratch}/topic/{name}", ['{"id":0}', '{"id":1}'])
        q = start_dedup_ingest(spark, source, f"{scratch}/out", f"{scratch}/marks",
                               f"{scratch}/checkpoint", trigger=None)
        q.awaitTermination()
    got = sorted((r["offset"], r["id"]) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [(0, 0), (1, 1), (5, 5), (6, 6)]


def test_running_kpi(spark, scratch):
    source = TopicSource(path=f"{scratch}/topic/*")
    write_topic(spark, f"{scratch}/topic/a", ['{"id":1,"amount":10}', '{"id":2}', "oops",
                                               '{"amount":400001}'])
    q = start_running_kpi(spark, source, f"{scratch}/kpi", f"{scratch}/cp", trigger=None)
    q.awaitTermination()
    r = spark.read.parquet(f"{scratch}/kpi").collect()[0]
    assert (r["records"], r["total_amount"], r["max_amount"]) == (4, 400011, 400001)


def test_windowed_kpi_merges_batches_and_counts_late_rows(spark, scratch):
    from lakepipe.sources.topics import TOPIC_SCHEMA
    from lakepipe.streaming.ingest import read_windowed_kpi, start_windowed_kpi

    def at(h, m=0):
        return datetime(2026, 3, 2, h, m, tzinfo=timezone.utc)

    def write(name, rows):
        spark.createDataFrame([(None, v.encode(), "t", 0, o, ts, 0) for v, o, ts in rows],
                              TOPIC_SCHEMA).coalesce(1).write.parquet(f"{scratch}/topic/{name}")

    write("a", [('{"amount":1}', 0, at(10)), ('{"amount":2}', 1, at(20))])
    write("b", [('{"amount":4}', 2, at(14, 30)), ('{"amount":8}', 3, at(5)),
                ('{"amount":16}', 4, at(20, 10))])
    source = TopicSource(path=f"{scratch}/topic/*", max_files_per_trigger=1)
    q = start_windowed_kpi(spark, source, f"{scratch}/kpi", f"{scratch}/cp", trigger=None)
    q.awaitTermination()
    got = {r["window_start"].hour: (r["records"], r["total_amount"], r["max_amount"])
           for r in read_windowed_kpi(spark, f"{scratch}/kpi").collect()}
    # 05:00 arrives a batch after 20:00 and still counts
    assert got == {5: (1, 8, 8), 10: (1, 1, 1), 14: (1, 4, 4), 20: (2, 18, 16)}


def test_dedup_batch_of_only_replays(spark, scratch):
    source = TopicSource(path=f"{scratch}/topic/*", max_files_per_trigger=1)
    write_topic(spark, f"{scratch}/topic/a", ['{"id":1}', '{"id":2}'])
    write_topic(spark, f"{scratch}/topic/b", ['{"id":1}', '{"id":2}'])  # the same offsets again
    write_topic(spark, f"{scratch}/topic/c", ['{"id":3}'], start=2)
    q = start_dedup_ingest(spark, source, f"{scratch}/out", f"{scratch}/marks",
                           f"{scratch}/checkpoint", trigger=None)
    q.awaitTermination()
    got = sorted((r["offset"], r["id"]) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [(0, 1), (1, 2), (2, 3)]


def offsets_topic(spark, folder, runs):
    """One file per run of ``(partition, offsets)``, to be read one a batch; ids tell the offsets."""
    for i, (partition, offsets) in enumerate(runs):
        rows = [(None, b'{"id":%d}' % o, "t", partition, o, T0, 0) for o in offsets]
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(f"{folder}/{i:02}")


@pytest.mark.parametrize("retained", [1, 5, 1000])
def test_replay_window_stores_each_message_once(spark, scratch, retained):
    runs = [(0, range(50, 90)), (0, range(80, 95)), (1, [7, 7, 3]), (0, range(10, 60)), (0, range(5, 20)),
            (1, [3, 4, 8]), (0, [94, 200, 51, 199])]
    source = TopicSource(path=f"{scratch}/topic/*", max_files_per_trigger=1)

    def take_in():
        start_replay_window_ingest(spark, source, f"{scratch}/table", f"{scratch}/state", f"{scratch}/checkpoint",
                                   retained, trigger=None).awaitTermination()
        return sorted((r["partition"], r["offset"], r["id"]) for r in spark.read.parquet(f"{scratch}/table").collect())

    offsets_topic(spark, f"{scratch}/topic", runs[:4])
    take_in()
    offsets_topic(spark, f"{scratch}/topic/later", runs[4:])
    source.path = f"{scratch}/topic/{{0*,later/*}}"  # goes on from the same checkpoint
    assert take_in() == sorted({(p, o, o) for p, offsets in runs for o in offsets})
    last = latest_batch_dir(spark, f"{scratch}/state", below=10**6)
    assert max(len(r["recent"]) for r in spark.read.parquet(last).collect()) <= retained


def test_catalog_table_grows_without_repeats(spark, scratch):
    source = TopicSource(path=f"{scratch}/topic/*")
    write_topic(spark, f"{scratch}/topic/a", ['{"id":1}', "oops", '{"name":"%s"}' % ("x" * 101)])

    def ids():
        rows = fill_table(spark, source, "growing_ledger", f"{scratch}/rejected", f"{scratch}/checkpoint").collect()
        return sorted(r["id"] or 0 for r in rows)

    assert ids() == [0, 1]
    write_topic(spark, f"{scratch}/topic/b", ['{"id":2}'], start=3)
    assert ids() == [0, 1, 2]
    assert ids() == [0, 1, 2]
    assert [r["name"] for r in spark.read.parquet(f"{scratch}/rejected").collect()] == ["x" * 101]


def test_preview_shows_rows_without_the_driver(spark, scratch, capsys):
    write_topic(spark, f"{scratch}/topic_messages.parquet", ['{"id":1,"name":"Ann","amount":10}', '{"id":2,"name":"Bo","amount":20}'])
    assert sorted((r["id"], r["name"]) for r in stream_decode_preview(spark, scratch).collect()) == [(1, "Ann"), (2, "Bo")]
    shown = capsys.readouterr().err
    assert "-- batch 0" in shown and "Ann" not in shown
