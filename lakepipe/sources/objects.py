"""Object stores as DataFrames.

An object collection is a DataFrame ``(bucket, key, size, last_modified,
body)``.  ``read_object_store`` builds it from the files under a root folder
(first folder level = bucket); tables that already hold objects in this shape
are used as they are.  Listing selects no body, so Spark never reads object
contents to list them.
"""

from __future__ import annotations

import re
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakepipe import storage
from lakepipe.functions.text import prefixed_key, unpacked_key

OBJECT_COLUMNS = ["bucket", "key", "size", "last_modified", "body"]


def _files(spark: SparkSession, root: str) -> DataFrame:
    """``(name, size, last_modified, body)`` of every file under ``root``, named by its path from there.

    Spark's file readers skip empty files and names that start with '_' or '.', so files are listed
    first, which reads no contents.  An empty file has an empty body; the body of a file that Spark
    does not or cannot read is NULL.
    """
    listed = spark.createDataFrame(
        [(path, size, modified) for path, size, modified in storage.list_files(spark, root)],
        "path string, size bigint, modified double")
    contents = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
                .option("ignoreCorruptFiles", True).load(root).select("path", "content"))
    inside = r"^.*?" + re.escape(root.rstrip("/").split(":", 1)[-1]) + r"/(.*)$"
    return listed.join(contents, "path", "left").select(
        F.regexp_extract("path", inside, 1).alias("name"), "size", F.timestamp_seconds("modified").alias("last_modified"),
        F.when(F.col("size") == 0, F.lit(b"")).otherwise(F.col("content")).alias("body"))


def read_object_store(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` as an object; the first folder level is the bucket.

    Bodies are read only when ``body`` is selected, and are NULL where a file does not load.  Keys keep
    spaces and Unicode as they are.
    """
    return _files(spark, root).select(
        F.regexp_extract("name", r"^([^/]*)/", 1).alias("bucket"), F.regexp_replace("name", r"^[^/]*/", "").alias("key"),
        "size", "last_modified", "body")


def inventory(objects: DataFrame) -> DataFrame:
    """``(bucket, key, size, last_modified)`` of every object, bodies unread."""
    return objects.select("bucket", "key", "size", "last_modified")


def text_objects(objects: DataFrame, bucket: str, prefix: str,
                 suffixes: tuple[str, ...]) -> DataFrame:
    """Whole objects decoded as UTF-8 text, one row per object."""
    cond = (F.col("bucket") == bucket) & F.col("key").startswith(prefix)
    ends = F.lit(False)
    for s in suffixes:
        ends = ends | F.col("key").endswith(s)
    return (objects.where(cond & ends)
            .select("bucket", "key", F.decode(F.col("body"), "UTF-8").alias("text")))


def tree_ingest(objects: DataFrame, prefix: str) -> tuple[DataFrame, DataFrame]:
    """Objects re-keyed under ``prefix``: ``(key, size, content)`` and failures.

    The relative path is kept; a non-empty prefix gains one '/'.  An object
    whose body could not be loaded (NULL body) is reported in the second frame
    with ``error`` and does not stop the rest.
    """
    loaded = objects.where(F.col("body").isNotNull()).select(
        prefixed_key(prefix, "key").alias("key"),
        F.octet_length("body").cast("bigint").alias("size"),
        F.col("body").alias("content"))
    failed = objects.where(F.col("body").isNull()).select(
        "bucket", "key", F.lit("body could not be read").alias("error"))
    return loaded, failed


def tree_ingest_files(spark: SparkSession, root: str, prefix: str) -> tuple[DataFrame, DataFrame]:
    """A directory tree on storage as ``(key, size, content)`` under ``prefix``, and the files that did not load."""
    return tree_ingest(_files(spark, root).select(F.lit("").alias("bucket"), F.col("name").alias("key"), "body"), prefix)


def object_keys(objects: DataFrame, prefix: str) -> DataFrame:
    """Target keys under ``prefix`` and names of decompressed LZ4 objects."""
    return objects.select("bucket", "key", prefixed_key(prefix, "key").alias("target_key"),
                          unpacked_key("key").alias("unpacked_key"))


# ----------------------------------------------------------------- LZ4 frames
LINES_SCHEMA = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("error", T.StringType()),
])

LINES_PER_BATCH = 65536
READ_CHUNK_BYTES = 1 << 20


def lz4_chunks(body: bytes):
    import pyarrow as pa
    stream = pa.CompressedInputStream(pa.BufferReader(body), "lz4")
    while True:
        chunk = stream.read(READ_CHUNK_BYTES)
        if not chunk:
            return
        yield chunk


def _lz4_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decompress LZ4 frames chunk by chunk and yield their text lines.

    Each frame is first streamed through once to check that it decompresses
    completely; only then is it streamed again to emit lines.  Memory per
    task is one read chunk plus one output batch, whatever the object size,
    and a broken frame yields one row with ``error`` set and no lines.
    """
    import codecs

    for batch in batches:
        for key, body in zip(batch["key"], batch["body"]):
            try:
                if not body:
                    raise EOFError("empty body")
                for _ in lz4_chunks(body):
                    pass
            except Exception as exc:  # a broken frame is reported, not raised
                yield pd.DataFrame([{"object_key": key, "line_no": None, "line": None,
                                     "error": f"{type(exc).__name__}: {exc}"}])
                continue
            decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
            lines: list[tuple] = []
            rest = ""
            number = 0
            for chunk in lz4_chunks(body):
                parts = (rest + decoder.decode(chunk)).split("\n")
                rest = parts.pop()
                for line in parts:
                    number += 1
                    lines.append((key, number, line, None))
                if len(lines) >= LINES_PER_BATCH:
                    yield pd.DataFrame(lines, columns=LINES_SCHEMA.names)
                    lines = []
            rest += decoder.decode(b"", final=True)
            if rest:
                lines.append((key, number + 1, rest, None))
            if lines:
                yield pd.DataFrame(lines, columns=LINES_SCHEMA.names)


def lz4_object_lines(objects: DataFrame) -> DataFrame:
    """``(object_key, line_no, line, error)`` for every object whose key ends in '.lz4'."""
    import lakepipe
    from lakepipe.session import ship_package
    ship_package(objects.sparkSession, lakepipe)
    lz4 = objects.where(F.col("key").endswith(".lz4")).select("key", "body")
    return lz4.mapInPandas(_lz4_lines, LINES_SCHEMA)


# ------------------------------------------------------- CSV with inference
def csv_objects_inferred(objects: DataFrame, bucket: str, suffix: str = ".csv") -> DataFrame:
    """CSV objects with a header line, types inferred from all values."""
    files = (objects.where((F.col("bucket") == bucket) & F.col("key").endswith(suffix))
             .select(F.split(F.decode("body", "UTF-8"), r"\r?\n", -1).alias("_lines")))
    lines = files.select(F.col("_lines")[0].alias("header"), F.posexplode("_lines").alias("pos", "line"))
    return typed_cells(lines.where((F.col("pos") == 0) | (F.trim("line") != ""))
                       .select("header", F.when(F.col("pos") > 0, F.col("line")).alias("line")))


def typed_cells(lines: DataFrame) -> DataFrame:
    """CSV lines (``header, line``) as columns named by the headers; a NULL line only tells of its header.

    The header travels with its own lines, so no join is needed.  A
    first pass finds, per column, the narrowest of int, bigint and double
    that holds every non-empty value (else string), as Spark's CSV inference
    does; the second pass casts.  Empty fields are NULL.
    """
    names: list[str] = []
    for row in lines.where(F.length("header") > 0).select("header").distinct().sort("header").collect():
        names += [name for name in row["header"].split(",") if name not in names]
    header = F.split("header", ",", -1)
    cells = lines.where("line IS NOT NULL").select(F.map_from_arrays(
        header, F.slice(F.concat(F.split("line", ",", -1), F.array_repeat(F.lit(None).cast("string"), F.size(header))),
                        1, F.size(header))).alias("cells"))
    raw = cells.select(*[F.nullif(F.col("cells")[n], F.lit("")).alias(n) for n in names])
    checks = []
    for n in names:
        c = F.col(f"`{n}`")
        checks += [F.count(c).alias(f"{n}__all"),
                   F.count(c.try_cast("int")).alias(f"{n}__int"),
                   F.count(c.try_cast("bigint")).alias(f"{n}__long"),
                   F.count(c.try_cast("double")).alias(f"{n}__double")]
    stats = raw.agg(*checks).collect()[0] if names else None
    typed = []
    for n in names:
        total = stats[f"{n}__all"]
        if total and stats[f"{n}__int"] == total:
            t = "int"
        elif total and stats[f"{n}__long"] == total:
            t = "bigint"
        elif total and stats[f"{n}__double"] == total:
            t = "double"
        else:
            t = "string"
        typed.append(F.col(f"`{n}`").try_cast(t).alias(n) if t != "string" else F.col(f"`{n}`"))
    return raw.select(*typed)
