"""Message decoding, rejects, offsets and the batch consumer on messages built here."""

from datetime import datetime, timezone

from lakepipe.operators.offsets import accept_new, offset_report, rejected_messages
from lakepipe.sources.topics import TOPIC_SCHEMA, decode_ingest, to_ingest_rows
from lakepipe.streaming.consumer import consume_batch, load_marks

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def topic(spark, values, partition=0, start=0):
    rows = [(None, None if v is None else v.encode("utf-8"), "t", partition, start + i, T0, 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_decode_edge_cases(spark):
    msgs = topic(spark, ['{"id":1,"name":"a","address":"x\\ny","amount":5,"z":1}',
                         '{"id":2}', '{"id":3,"name":"b","amount":3000000000}',
                         '{"id":"4","name":7,"amount":1.5}', "oops", None, "[1,2]", "null", ""])
    got = [tuple(r) for r in decode_ingest(msgs).collect()]
    assert got == [(1, "a", "x\ny", 5), (2, None, None, None), (3, "b", None, None),
                   (None, "7", None, None)] + [(None,) * 4] * 5


def test_wide_decode_takes_64_bit(spark):
    msgs = topic(spark, ['{"id":3000000000,"amount":-5}'])
    assert [tuple(r) for r in decode_ingest(msgs, wide=True).collect()] == [
        (3000000000, None, None, -5)]


def test_reject_reasons(spark):
    long_name = "n" * 101
    msgs = topic(spark, ['{"id":1,"name":"ok"}', "oops", None, '{"id":"4"}',
                         '{"name":7,"id":null}', f'{{"name":"{long_name}"}}', "[1]"])
    got = {r["offset"]: r["reason"] for r in rejected_messages(msgs).collect()}
    assert got == {1: "not_json", 2: "not_json", 3: "bad_field", 5: "too_long", 6: "not_json"}


def test_duplicate_ids_are_kept(spark):
    msgs = topic(spark, ['{"id":7,"amount":1}', '{"id":7,"amount":1}'])
    assert to_ingest_rows(msgs).count() == 2


def test_marks_per_partition(spark):
    a = topic(spark, ['{"id":1}'] * 3, partition=0)
    b = topic(spark, ['{"id":2}'] * 2, partition=1, start=10)
    marks = spark.createDataFrame([("t", 0, 1)], "topic string, partition int, mark bigint")
    kept = accept_new(a.unionByName(b).unionByName(a), marks)
    assert sorted((r["partition"], r["offset"]) for r in kept.collect()) == [(0, 2), (1, 10), (1, 11)]


def test_offset_report_counts_replays_once(spark):
    msgs = topic(spark, ['{"id":1}'] * 3).unionByName(topic(spark, ['{"id":1}']))
    r = offset_report(msgs).collect()[0]
    assert (r["last_offset"], r["new_messages"], r["replays"]) == (2, 3, 1)


def test_consumer_second_run_takes_only_new(spark, scratch):
    first = topic(spark, ['{"id":1}'] * 3)
    both = first.unionByName(topic(spark, ['{"id":2}'] * 2, start=3))
    consume_batch(spark, first, f"{scratch}/landing", f"{scratch}/marks",
                  run_time=datetime(2026, 3, 3, tzinfo=timezone.utc))
    second = consume_batch(spark, both, f"{scratch}/landing", f"{scratch}/marks",
                           run_time=datetime(2026, 3, 4, tzinfo=timezone.utc))
    assert sorted(r["offset"] for r in second.collect()) == [3, 4]
    assert [tuple(r) for r in load_marks(spark, f"{scratch}/marks").collect()] == [("t", 0, 4)]
    assert spark.read.parquet(f"{scratch}/landing").count() == 5


def test_non_text_values_for_text_fields_are_null(spark):
    msgs = topic(spark, ['{"id":1,"name":{"a":1},"address":[1]}', '{"id":2,"name":true}',
                         '{"id":3,"name":"true","address":"{x"}', '{"id":4,"name":12.5}'])
    got = [tuple(r) for r in decode_ingest(msgs).collect()]
    assert got == [(1, None, None, None), (2, None, None, None), (3, "true", "{x", None),
                   (4, "12.5", None, None)]
    reasons = {r["offset"]: r["reason"] for r in rejected_messages(msgs).collect()}
    assert reasons == {0: "bad_field", 1: "bad_field"}


def test_non_standard_json_is_not_accepted(spark):
    msgs = topic(spark, ["{'id': 1}", '{"id":NaN,"name":NaN}', '{"id":1,"id":2}'])
    got = [tuple(r) for r in decode_ingest(msgs).collect()]
    assert got == [(None,) * 4, (None,) * 4, (2, None, None, None)]


def test_starting_offsets_after_marks(spark):
    import json

    from lakepipe.sources.topics import starting_offsets_json
    marks = spark.createDataFrame([("t", 0, 41), ("t", 2, 9), ("u", 0, 0)],
                                  "topic string, partition int, mark bigint")
    assert json.loads(starting_offsets_json(marks, {"t": 3})) == {
        "t": {"0": 42, "1": -2, "2": 10}, "u": {"0": 1}}


def test_only_one_whole_utf8_object_is_decoded(spark):
    values = [b'{"id":1,"name":"a"} x', b'{"id":2}{"id":3}', b'{"id":4},"w":2', b'{"id":5} , {"id":6}',
              b'{"id":7,"name":"a\xff\xfeb"}', b'{"id":8,"o":{"p":"}"}}  \n', b'{"id":9}\n', b'{"id":10,"name":"}"}']
    rows = [(None, v, "t", 0, i, T0, 0) for i, v in enumerate(values)]
    msgs = spark.createDataFrame(rows, TOPIC_SCHEMA)
    assert [r["id"] for r in decode_ingest(msgs).collect()] == [None] * 5 + [8, 9, 10]
    rejected = {r["offset"]: r["reason"] for r in rejected_messages(msgs).collect()}
    assert rejected == dict.fromkeys(range(5), "not_json")


def test_numbers_given_as_text_keep_their_spelling(spark):
    long_text = "q" * 30000 + '\\" 5 \\\\'
    msgs = topic(spark, ['{"x":[1,-2.0],"name":1.50,"address":1E5}', '{"name":"1.50","address":-0.10,"id":3}',
                         f'{{"z":"{long_text}","name":12.000}}'])
    assert [tuple(r)[:3] for r in decode_ingest(msgs).collect()] == [
        (None, "1.50", "1E5"), (3, "1.50", "-0.10"), (None, "12.000", None)]
