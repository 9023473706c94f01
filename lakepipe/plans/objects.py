"""Object-store jobs over the ``store_objects`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepipe.session import read_table, work_dir
from lakepipe.sources.flow_csv import FLOW_NAMES, parse_flow_lines
from lakepipe.sources.object_load import load_objects
from lakepipe.sources.objects import (csv_objects_inferred, inventory,
                                      lz4_object_lines, object_keys,
                                      text_objects, tree_ingest)

NOTE_SUFFIXES = (".txt", ".md", ".log")
ARCHIVE_PREFIX = "archive"
BACKUP_PREFIX = "backup/2026"


def objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_objects")


def spread_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects spread over the cores for per-object CPU work (decoding bodies)."""
    return objects(spark, data_dir)


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, size and modification time of every object; bodies are not read."""
    return inventory(objects(spark, data_dir))


def text_object_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text notes of the docs bucket as whole UTF-8 strings."""
    return text_objects(objects(spark, data_dir), "docs", "notes/", NOTE_SUFFIXES)


def file_tree_ingest(spark: SparkSession, data_dir: str, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """Load the docs tree under a new prefix into a ``(key, size, content)`` table."""
    base = work_dir(spark, "tree-ingest")
    docs = objects(spark, data_dir).where(F.col("bucket") == "docs")
    loaded, failed = tree_ingest(docs, prefix)
    loaded.write.parquet(f"{base}/objects")
    failed.write.parquet(f"{base}/failed")
    return spark.read.parquet(f"{base}/objects")


def object_key(spark: SparkSession, data_dir: str, prefix: str = BACKUP_PREFIX) -> DataFrame:
    """Target keys under a backup prefix and names of unpacked LZ4 objects."""
    return object_keys(objects(spark, data_dir), prefix)


def lz4_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompress LZ4 flow CSV objects on the executors and convert them to Parquet.

    Input objects are only read.  Objects whose frame is broken are written
    to a failure report and produce no rows; the rest are parsed by the flow
    read rule with lossless 64-bit fields.
    """
    base = work_dir(spark, "lz4")
    lines = lz4_object_lines(spread_objects(spark, data_dir))
    # Stage the decompressed lines once so decompression is not repeated for
    # the report and the conversion.
    lines.write.parquet(f"{base}/lines")
    staged = spark.read.parquet(f"{base}/lines")
    staged.where(F.col("error").isNotNull()).select("object_key", "error") \
        .write.parquet(f"{base}/failed")
    good = staged.where(F.col("error").isNull()).select(
        F.col("object_key").alias("file_name"), "object_key", "line_no", "line")
    parse_flow_lines(good, lossless=True, keep=("object_key",)) \
        .write.option("compression", "snappy").parquet(f"{base}/parquet")
    return spark.read.parquet(f"{base}/parquet").select("object_key", *FLOW_NAMES)


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index-close CSV objects of the markets bucket with inferred types."""
    return csv_objects_inferred(spread_objects(spark, data_dir), "markets", ".csv")


def object_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole store loaded into a new catalog schema; tells what became of every object."""
    location = work_dir(spark, "object_store")
    schema = location.rsplit("/", 1)[-1].replace("-", "_")
    spark.sql(f"CREATE DATABASE {schema} LOCATION '{location}'")
    return load_objects(objects(spark, data_dir), schema)


# ---------------------------------------------------------------------------
# Cross-check SQL (DuckDB) for the object-store jobs.
FILE_INVENTORY_SQL = ("SELECT bucket, key, size, last_modified AT TIME ZONE 'UTC' AS last_modified "
                      "FROM store_objects")
TEXT_OBJECTS_SQL = """
SELECT bucket, key, decode(body) AS text FROM store_objects
WHERE bucket = 'docs' AND starts_with(key, 'notes/')
  AND (ends_with(key, '.txt') OR ends_with(key, '.md') OR ends_with(key, '.log'))"""
TREE_INGEST_SQL = """
SELECT 'archive/' || key AS key, octet_length(body) AS size, body AS content
FROM store_objects WHERE bucket = 'docs'"""
OBJECT_KEY_SQL = """
SELECT bucket, key, 'backup/2026/' || key AS target_key,
       CASE WHEN ends_with(key, '.lz4') THEN regexp_replace(key, '\\.lz4$', '.csv') END
         AS unpacked_key
FROM store_objects"""

# The index-close columns, in header order.
CLOSE_COLUMNS = ["snp_close", "nyse_close", "djia_close", "nikkei_close", "hangseng_close",
                 "ftse_close", "dax_close", "aord_close"]

INFERRED_CLOSES_SQL = """
WITH f AS (
  SELECT string_split_regex(decode(body), '\\r?\\n') AS lines FROM store_objects
  WHERE bucket = 'markets' AND ends_with(key, '.csv')
), l AS (
  SELECT string_split(lines[1], ',') AS names, unnest(lines[2:]) AS line FROM f
)
SELECT """ + ",\n       ".join(
    f"TRY_CAST(nullif(string_split(line, ',')[list_position(names, '{c}')], '') AS DOUBLE) AS {c}"
    for c in CLOSE_COLUMNS) + """
FROM l WHERE trim(line) <> ''"""
