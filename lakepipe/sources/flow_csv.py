"""Network-flow CSV: the fixed 27-column record, read by position.

Flow files carry a header line that may not match the fields (a short
20-name header is common), so fields are bound by position, never by header
name.  Two inputs are supported:

* real CSV files on storage, read with ``spark.read.csv`` and an explicit
  all-text schema (no inference pass), header line skipped per file;
* a table of landed lines ``(file_name, line_no, line)``, parsed with
  ``from_csv`` so that a quoted field may hold commas.

Both produce the same all-text frame, then ``type_flow_fields`` applies
the numeric types.  Everything stays inside Spark expressions, so the scan is
split across the cluster file by file and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakepipe.functions.numbers import integer_or_null

# The 27 flow columns in file order, with the types the converter declares.
FLOW_COLUMNS = [
    ("timestamp", "string"),
    ("id_uint16", "int"),
    ("id_string", "string"),
    ("ip_string1", "string"),
    ("port_uint16", "int"),
    ("ip_string2", "string"),
    ("port_uint16_2", "int"),
    ("num_uint16_1", "int"),
    ("num_uint16_2", "int"),
    ("num_uint16_3", "int"),
    ("num_uint16_4", "int"),
    ("data_string1", "string"),
    ("data_string2", "string"),
    ("numeric_uint16", "int"),
    ("time_usec_uint64", "bigint"),
    ("timestamp_uint64", "bigint"),
    ("flags_uint16", "int"),
    ("one_or_zero_uint8", "int"),
    ("response_code_uint16", "int"),
    ("data_string3", "string"),
    ("numeric_uint8", "int"),
    ("data_length_bytes_uint16", "int"),
    ("numeric_uint16_2", "int"),
    ("time_seconds_uint16", "int"),
    ("data_string4", "string"),
    ("one_or_zero_uint8_2", "int"),
    ("flag_uint16", "int"),
]

FLOW_NAMES = [name for name, _ in FLOW_COLUMNS]
FLOW_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in FLOW_NAMES])
FLOW_TEXT_DDL = ", ".join(f"`{n}` STRING" for n in FLOW_NAMES)

# Unsigned 64-bit fields; the lossless reading keeps them as decimal(20,0).
UINT64_COLUMNS = ("time_usec_uint64", "timestamp_uint64")
LOSSLESS_UINT64_TYPE = "decimal(20,0)"


def flow_types(lossless: bool = False) -> list[tuple[str, str]]:
    """Column names and Spark SQL types, optionally with lossless uint64."""
    if not lossless:
        return list(FLOW_COLUMNS)
    return [(n, LOSSLESS_UINT64_TYPE if n in UINT64_COLUMNS else t) for n, t in FLOW_COLUMNS]


def flow_schema(lossless: bool = False) -> T.StructType:
    return T.StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in flow_types(lossless)))


def strip_line_end(line) -> Column:
    """A trailing carriage return is a line ending, not data."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, "\r$", "")


def is_data_line(line_no="line_no", line="line") -> Column:
    """Line 1 of a file is its header; blank lines carry no record."""
    return (F.col(line_no) != 1) & (F.trim(strip_line_end(line)) != "")


def split_flow_text(line) -> Column:
    """Split one CSV line into the 27 text fields by position.

    Missing fields are NULL, extra fields are ignored, an empty field is NULL,
    and a double-quoted field may hold commas.
    """
    return F.from_csv(strip_line_end(line), FLOW_TEXT_DDL, {"mode": "PERMISSIVE"})


def flow_lines_as_text(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Data lines of a ``(file_name, line_no, line)`` table as 27 text columns."""
    parsed = (lines.where(is_data_line())
              .select(*keep, split_flow_text("line").alias("_r")))
    return parsed.select(*keep, *[F.col("_r")[n].alias(n) for n in FLOW_NAMES])


def type_flow_fields(text: DataFrame, lossless: bool = False,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast the 27 text fields to their declared types.

    A number field takes a plain, optionally signed decimal integer that fits
    its type, otherwise NULL; the other fields of the row are unaffected.
    """
    cols = []
    for name, spark_type in flow_types(lossless):
        if spark_type == "string":
            cols.append(F.col(name))
        else:
            cols.append(integer_or_null(F.col(name), spark_type).alias(name))
    return text.select(*keep, *cols)


def parse_flow_lines(lines: DataFrame, lossless: bool = False,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed flow records from a table of landed lines."""
    return type_flow_fields(flow_lines_as_text(lines, keep), lossless, keep)


def read_flow_csv(spark: SparkSession, path, lossless: bool = False,
                  with_file: bool = False) -> DataFrame:
    """Typed flow records from CSV files on storage.

    Uses an explicit all-text schema (no inference pass), skips each file's
    header line whatever it holds, and binds fields by position.
    """
    reader = (spark.read.schema(FLOW_TEXT_SCHEMA)
              .option("header", True)
              .option("enforceSchema", True)
              .option("mode", "PERMISSIVE"))
    paths = [path] if isinstance(path, str) else list(path)
    df = reader.csv(paths)
    keep = ()
    if with_file:
        df = df.withColumn("file_name", F.col("_metadata.file_path"))
        keep = ("file_name",)
    return type_flow_fields(df, lossless, keep)
