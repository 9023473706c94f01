"""Object collections: keys, text, tree ingest, LZ4 frames and inferred CSV."""

from datetime import datetime, timezone

import pyarrow as pa

from lakepipe import storage
from lakepipe.session import read_table
from lakepipe.sources.flow_csv import parse_flow_lines
from lakepipe.sources.object_load import load_objects
from lakepipe.sources.objects import (csv_objects_inferred, inventory, lz4_object_lines, object_keys, read_object_store,
                                      text_objects, tree_ingest, tree_ingest_files)

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
SCHEMA = "bucket string, key string, size bigint, last_modified timestamp, body binary"


def objs(spark, items):
    return spark.createDataFrame([(b, k, len(v), T0, v) for b, k, v in items], SCHEMA)


def lz4(data: bytes) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "lz4") as out:
        out.write(data)
    return sink.getvalue().to_pybytes()


def test_keys_and_prefix_law(spark):
    df = objs(spark, [("docs", "a/b.csv.lz4", b"x"), ("docs", "top.txt", b"")])
    for prefix in ("archive", "archive/"):
        got = {r["key"]: r["target_key"] for r in object_keys(df, prefix).collect()}
        assert got == {"a/b.csv.lz4": "archive/a/b.csv.lz4", "top.txt": "archive/top.txt"}
    got = {r["key"]: r["target_key"] for r in object_keys(df, "").collect()}
    assert got["top.txt"] == "top.txt"
    unpacked = {r["key"]: r["unpacked_key"] for r in object_keys(df, "").collect()}
    assert unpacked == {"a/b.csv.lz4": "a/b.csv.csv", "top.txt": None}


def test_text_and_tree(spark):
    df = objs(spark, [("docs", "notes/a.md", "é\n ".encode()), ("docs", "notes/e.txt", b""),
                      ("docs", "notes/x.bin", b"\xff")])
    got = {r["key"]: r["text"] for r in text_objects(df, "docs", "notes/", (".md", ".txt")).collect()}
    assert got == {"notes/a.md": "é\n ", "notes/e.txt": ""}
    loaded, failed = tree_ingest(df, "archive")
    assert {r["key"]: r["size"] for r in loaded.collect()} == {
        "archive/notes/a.md": 4, "archive/notes/e.txt": 0, "archive/notes/x.bin": 1}
    assert failed.count() == 0


def test_lz4_round_trip_and_broken_frame(spark):
    csv = ("h1,h2\n" + "20210101010101,5" + "\n\n").encode()
    good = lz4(csv)
    df = objs(spark, [("landing", "f/a.csv.lz4", good), ("landing", "f/b.csv.lz4", good[:-9]),
                      ("landing", "f/c.csv", csv)])
    lines = lz4_object_lines(df).collect()
    errors = [r for r in lines if r["error"]]
    assert [r["object_key"] for r in errors] == ["f/b.csv.lz4"]
    data = spark.createDataFrame([r for r in lines if not r["error"]],
                                 "object_key string, line_no bigint, line string, error string")
    rows = parse_flow_lines(data, lossless=True).collect()
    assert [(r["timestamp"], r["id_uint16"]) for r in rows] == [("20210101010101", 5)]


def test_inferred_csv(spark):
    body = b"a_close,b_close\n1.5,2\n,3.25\n\n"
    df = objs(spark, [("markets", "closes/x.csv", body), ("markets", "closes/y.csv", b"a_close,b_close\n4,5.5\n")])
    out = csv_objects_inferred(df, "markets")
    assert out.dtypes == [("a_close", "double"), ("b_close", "double")]
    assert sorted(map(repr, map(tuple, out.collect()))) == sorted(
        map(repr, [(1.5, 2.0), (None, 3.25), (4.0, 5.5)]))


def write_files(spark, root, files):
    for name, data in files.items():
        storage.write_bytes_exclusive(spark, f"{root}/{name}", data)


FILES = {"docs/n/a.txt": b"hello", "docs/n/empty.txt": b"", "docs/_draft é.md": b"hidden from readers", "docs/.x": b""}


def test_every_file_is_listed(spark, scratch):
    write_files(spark, scratch, FILES)
    got = {f"{r['bucket']}/{r['key']}": r["size"] for r in inventory(read_object_store(spark, scratch)).collect()}
    assert got == {name: len(data) for name, data in FILES.items()}


def test_tree_ingest_accounts_for_every_file(spark, scratch):
    write_files(spark, f"{scratch}/tree", FILES)
    loaded, failed = tree_ingest_files(spark, f"{scratch}/tree", "archive")
    assert {r["key"]: (r["size"], bytes(r["content"])) for r in loaded.collect()} == {
        f"archive/{name}": (len(data), data) for name, data in FILES.items() if "_draft" not in name}
    assert [r["key"] for r in failed.collect()] == ["docs/_draft é.md"]


def plain_load(bucket, key, body):
    """``table, status, rows`` of one object by the rules, read in one go."""
    table = ("flows" if key.endswith(".lz4") else "closes" if bucket == "markets" and key.endswith(".csv")
             else "notes" if key.endswith((".txt", ".md", ".log")) else None)
    if table is None:
        return None, "skipped", 0
    try:
        if table == "flows":
            if not body:
                return table, "failed", 0
            body = pa.CompressedInputStream(pa.BufferReader(body), "lz4").read()
        text = body.decode()
    except (OSError, UnicodeDecodeError):
        return table, "failed", 0
    lines = [line for line in text.split("\n")[1:] if line.removesuffix("\r")]
    return table, "loaded", 1 if table == "notes" else len(lines)


def load_and_check(spark, store, schema, folder):
    spark.sql(f"CREATE DATABASE {schema} LOCATION '{folder}'")
    report = load_objects(store, schema).collect()
    assert sorted(map(tuple, report), key=repr) == sorted(
        [(r["bucket"], r["key"], *plain_load(r["bucket"], r["key"], r["body"])) for r in store.collect()], key=repr)
    for table in {r["table_name"] for r in report if r["rows_loaded"]}:
        assert spark.table(f"{schema}.{table}").count() == sum(r["rows_loaded"] for r in report if r["table_name"] == table)


def test_store_load_accounts_for_every_object(spark, scratch):
    csv = b"h\r\n1,2\r\n\r\n  \n3,4"
    store = objs(spark, [("landing", "a.csv.lz4", lz4(csv)), ("landing", "b.lz4", lz4(csv)[:-7]), ("landing", "c.lz4", b""),
                         ("landing", "d.lz4", lz4(b"")), ("landing", "e.lz4", lz4(b"h\n\xff")), ("landing", "f.csv", csv),
                         ("markets", "g.csv", b"x_close,y_close\n1.5,2\n\n,3"), ("markets", "_h.csv", b""),
                         ("markets", "i.csv", b"x_close,y_close"), ("markets", "j.csv", b"x\n\xff"),
                         ("docs", ".k.txt", b""), ("docs", "l.md", "é\n".encode()), ("docs", "m.TXT", b"x")])
    load_and_check(spark, store, "small_store", f"{scratch}/small")
    assert spark.table("small_store.closes").dtypes == [("x_close", "double"), ("y_close", "int")]
    assert {r["text"] for r in spark.table("small_store.notes").collect()} == {"", "é\n"}
    assert {r["timestamp"] for r in spark.table("small_store.flows").collect()} == {"1", "  ", "3"}


def test_store_load_without_loadable_objects(spark, scratch):
    load_and_check(spark, objs(spark, [("docs", "x.bin", b"1")]), "idle_store", f"{scratch}/idle")


def test_store_load_of_the_whole_table(spark, data_dir, scratch):
    load_and_check(spark, read_table(spark, data_dir, "store_objects"), "whole_store", f"{scratch}/whole")
