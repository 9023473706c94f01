"""A whole object store loaded into tables, with an account of every object.

Each object is opened once, by the rule that fits its key: LZ4 frames are unpacked, CSV text is
cut into lines, notes are read whole.  An object that is broken is reported and the rest go on.
Objects themselves are only read.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import lakepipe
from lakepipe.session import ship_package, work_dir
from lakepipe.sources.flow_csv import FLOW_NAMES, split_flow_text, type_flow_fields
from lakepipe.sources.objects import LINES_PER_BATCH, READ_CHUNK_BYTES, lz4_chunks, typed_cells

FLOWS, CLOSES, NOTES = TABLES = ("flows", "closes", "notes")
NOTE_SUFFIXES = (".txt", ".md", ".log")

# One row per line or note; a last row per object, without a number, has its count of rows or its error.
PIECES = ("bucket string, key string, table_name string, number long, header string, line string, "
          "row_count long, error string")
_COLUMNS = [part.split()[0] for part in PIECES.split(", ")]


def table_for(bucket: str = "bucket", key: str = "key"):
    """The table that an object belongs to, NULL for none; the first rule that fits counts."""
    name = F.col(key)
    note = F.lit(False)
    for suffix in NOTE_SUFFIXES:
        note = note | name.endswith(suffix)
    return (F.when(name.endswith(".lz4"), FLOWS).when((F.col(bucket) == "markets") & name.endswith(".csv"), CLOSES)
            .when(note, NOTES))


def _text_chunks(table: str, body: bytes) -> Iterator[str]:
    """The object's text in bounded pieces; raises for a broken frame or invalid UTF-8."""
    if table == FLOWS and not body:
        raise EOFError("empty body")
    decoder = codecs.getincrementaldecoder("utf-8")()
    pieces = lz4_chunks(body) if table == FLOWS else (
        body[i:i + READ_CHUNK_BYTES] for i in range(0, len(body), READ_CHUNK_BYTES))
    for piece in pieces:
        yield decoder.decode(piece)
    yield decoder.decode(b"", final=True)


def _lines(chunks: Iterator[str]) -> Iterator[str]:
    rest: list[str] = []
    for chunk in chunks:
        first, *others = chunk.split("\n")
        rest.append(first)
        for other in others:
            yield "".join(rest)
            rest = [other]
    if any(rest):
        yield "".join(rest)


def _pieces(bucket: str, key: str, table: str, body: bytes) -> Iterator[tuple]:
    """The rows of one object, in the order of ``PIECES``."""
    try:
        if body is None:
            raise OSError("body could not be read")
        for _ in _text_chunks(table, body):  # nothing of a broken object is loaded
            pass
    except Exception as problem:
        yield bucket, key, table, None, None, None, 0, f"{type(problem).__name__}: {problem}"
        return
    loaded, header = 0, None
    if table == NOTES:
        loaded = 1
        yield bucket, key, table, 1, None, "".join(_text_chunks(table, body)), None, None
    else:
        for number, line in enumerate(_lines(_text_chunks(table, body)), 1):
            line = line.removesuffix("\r")
            if number == 1:
                header = line
            elif line:
                loaded += 1
                yield bucket, key, table, number, header, line, None, None
    yield bucket, key, table, None, header, None, loaded, None


def _open_objects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=_COLUMNS).astype({"number": "Int64", "row_count": "Int64"})

    for batch in batches:
        rows: list[tuple] = []
        for item in zip(batch["bucket"], batch["key"], batch["table_name"], batch["body"]):
            for piece in _pieces(*item):
                rows.append(piece)
                if len(rows) >= LINES_PER_BATCH:
                    yield frame(rows)
                    rows = []
        yield frame(rows)


def load_objects(objects: DataFrame, schema: str) -> DataFrame:
    """Write the tables ``flows``, ``closes`` and ``notes`` of the catalog schema ``schema``.

    Returns ``bucket, key, table_name, status, rows_loaded`` for every object: ``loaded``, ``failed`` (a broken
    frame or text that is not UTF-8) or ``skipped`` (no table takes it).  The first line of a CSV object is its
    header; lines with nothing in them are left out.
    """
    spark = objects.sparkSession
    ship_package(spark, lakepipe)
    routed = objects.withColumn("table_name", table_for())
    folder = work_dir(spark, "object-pieces")
    (routed.where("table_name IS NOT NULL").select("bucket", "key", "table_name", "body")
     .mapInPandas(_open_objects, PIECES).write.partitionBy("table_name").parquet(folder))
    pieces = spark.read.schema(PIECES).parquet(folder)
    lines = pieces.where("number IS NOT NULL")

    flows = lines.where(F.col("table_name") == FLOWS).select(F.col("key").alias("object_key"),
                                                             split_flow_text("line").alias("fields"))
    type_flow_fields(flows.select("object_key", *[F.col("fields")[name].alias(name) for name in FLOW_NAMES]),
                     lossless=True, keep=("object_key",)).write.saveAsTable(f"{schema}.{FLOWS}")
    closes = typed_cells(pieces.where((F.col("table_name") == CLOSES) & F.col("error").isNull()).select("header", "line"))
    if closes.columns:  # without any header there is nothing to name columns by
        closes.write.saveAsTable(f"{schema}.{CLOSES}")
    (lines.where(F.col("table_name") == NOTES).select("bucket", "key", F.col("line").alias("text"))
     .write.saveAsTable(f"{schema}.{NOTES}"))

    opened = pieces.where("number IS NULL").select(
        "bucket", "key", "table_name", F.when(F.col("error").isNull(), "loaded").otherwise("failed").alias("status"),
        F.col("row_count").alias("rows_loaded"))
    return opened.unionByName(routed.where("table_name IS NULL").select(
        "bucket", "key", "table_name", F.lit("skipped").alias("status"), F.lit(0).cast("long").alias("rows_loaded")))
