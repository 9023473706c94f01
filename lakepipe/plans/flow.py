"""Network-flow CSV jobs: conversion to Parquet, validation, time checks,
previews and profiles.

The landed files arrive as the ``flow_csv`` table of lines
``(file_name, line_no, line)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepipe.functions.text import base_name
from lakepipe.functions.times import compact_utc_time
from lakepipe.operators.flow_validation import flow_line_problems, flow_lines_passing
from lakepipe.operators.profile import approx_profile
from lakepipe.session import read_table, work_dir
from lakepipe.sources.flow_csv import (FLOW_NAMES, flow_lines_as_text, read_flow_csv,
                                       parse_flow_lines)


def flow_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed lines, spread over the cores when the input has few splits."""
    return read_table(spark, data_dir, "flow_csv")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Snappy Parquet, replacing whatever is at ``path``."""
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def convert_flow_lines(spark: SparkSession, lines: DataFrame, out: str,
                       lossless: bool = False) -> DataFrame:
    """Convert landed flow lines to Parquet at ``out`` and read it back."""
    write_parquet(parse_flow_lines(lines, lossless), out)
    return spark.read.parquet(out)


def flow_csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow CSV to Snappy Parquet with the declared 27-column schema.

    The two unsigned 64-bit fields are read as bigint, as the converter
    declares, so values above 2^63-1 become NULL.
    """
    return convert_flow_lines(spark, flow_lines(spark, data_dir),
                              work_dir(spark, "flow-parquet"))


def flow_csv_to_parquet_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow CSV to Parquet keeping every unsigned 64-bit value as decimal(20,0)."""
    return convert_flow_lines(spark, flow_lines(spark, data_dir),
                              work_dir(spark, "flow-parquet-lossless"), lossless=True)


def convert_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every flow file in one job, one output folder per source file.

    The output is partitioned by ``source_file`` (the file's base name), so
    each file's rows land in their own folder without any shuffle: the
    writer routes rows by value within each task.
    """
    out = work_dir(spark, "flow-many")
    lines = flow_lines(spark, data_dir).withColumn("source_file", base_name("file_name"))
    records = parse_flow_lines(lines, keep=("source_file",))
    write_parquet(records, out, ["source_file"])
    # With its schema given, a file named 0007.csv keeps its name as text.
    return spark.read.schema(records.schema).parquet(out).select("source_file", *FLOW_NAMES)


def flow_csv_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bad flow lines with a reason; convert the valid ones.

    Bad lines, with their text, are written to a quarantine table; lines
    that pass go on to Parquet conversion.  The returned frame is the
    quarantine's ``(file_name, line_no, reason)``.
    """
    base = work_dir(spark, "flow-validate")
    lines = flow_lines(spark, data_dir)
    flow_line_problems(lines).write.mode("overwrite").parquet(f"{base}/quarantine")
    write_parquet(parse_flow_lines(flow_lines_passing(lines), lossless=True), f"{base}/valid")
    return spark.read.parquet(f"{base}/quarantine").select("file_name", "line_no", "reason")


def real_flow_time(c) -> "F.Column":
    """A 14-digit text that forms a real calendar time yyyyMMddHHmmss, as UTC."""
    return compact_utc_time(c)


def flow_time_summary(records: DataFrame) -> DataFrame:
    """``(records, valid_times, invalid_times, first_time, last_time)``."""
    t = real_flow_time("timestamp")
    return records.agg(
        F.count(F.lit(1)).alias("records"),
        F.count(t).alias("valid_times"),
        (F.count(F.lit(1)) - F.count(t)).alias("invalid_times"),
        F.min(t).alias("first_time"),
        F.max(t).alias("last_time"))


def flow_timestamp_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many flow records carry a real time, and the range of those times."""
    return flow_time_summary(parse_flow_lines(flow_lines(spark, data_dir)))


def limit_head(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` data lines in (file_name, line_no) order, three fields as text.

    Ordered then limited, so Spark plans a top-k (TakeOrderedAndProject):
    each task keeps only its best ``n`` rows and no full sort happens.
    """
    text = flow_lines_as_text(flow_lines(spark, data_dir), keep=("file_name", "line_no"))
    return (text.select("file_name", "line_no", "timestamp", "id_uint16", "id_string")
            .orderBy("file_name", "line_no").limit(n))


def table_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the lossless flow records: non-NULL count and distinct estimate."""
    records = parse_flow_lines(flow_lines(spark, data_dir), lossless=True)
    return approx_profile(records)


# ---------------------------------------------------------------------------
# Cross-check SQL (DuckDB) for the flow jobs, over the ``flow_csv`` lines table.
# A line is split with a regular expression that honours double-quoted
# fields; '' and '""' are empty (NULL) fields.

def _flow_sql_fields() -> str:
    return r"""
WITH data AS (
  SELECT file_name, line_no,
         regexp_extract_all(regexp_replace(line, '\r$', ''),
                            '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS raw
  FROM flow_csv
  WHERE line_no <> 1 AND trim(regexp_replace(line, '\r$', '')) <> ''
), fields AS (
  SELECT file_name, line_no, raw,
         [CASE WHEN x = '' OR x = '""' THEN NULL
               WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END
          FOR x IN raw] AS v
  FROM data
)"""


def _flow_sql_typed(lossless: bool) -> str:
    from lakepipe.sources.flow_csv import flow_types
    duck = {"int": "INTEGER", "bigint": "BIGINT", "decimal(20,0)": "DECIMAL(20,0)"}
    cols = []
    for i, (name, t) in enumerate(flow_types(lossless), start=1):
        if t == "string":
            cols.append(f'v[{i}] AS "{name}"')
        else:
            cols.append(f"CASE WHEN regexp_full_match(v[{i}], '[+-]?[0-9]+') "
                        f'THEN TRY_CAST(v[{i}] AS {duck[t]}) END AS "{name}"')
    return ",\n       ".join(cols)


FLOW_RECORDS_SQL = _flow_sql_fields() + "\nSELECT " + _flow_sql_typed(False) + "\nFROM fields"
FLOW_RECORDS_LOSSLESS_SQL = (_flow_sql_fields() + "\nSELECT " + _flow_sql_typed(True)
                             + "\nFROM fields")
FLOW_FILES_SQL = (_flow_sql_fields() + "\nSELECT regexp_replace(regexp_extract(file_name, "
                  "'([^/]*)$', 1), '\\.[^.]*$', '') AS source_file,\n       "
                  + _flow_sql_typed(False) + "\nFROM fields")
FLOW_HEAD_SQL = (_flow_sql_fields() + "\nSELECT file_name, line_no, v[1] AS \"timestamp\", "
                 "v[2] AS id_uint16, v[3] AS id_string FROM fields "
                 "ORDER BY file_name, line_no LIMIT 20")


def _flow_problem_sql() -> str:
    from lakepipe.operators.flow_validation import NUMBER_FIELDS, upper_bound
    names = FLOW_NAMES
    idx = {n: i + 1 for i, n in enumerate(names)}
    empty = " OR ".join(f"v[{i}] IS NULL" for i in range(1, 28))
    nan = " OR ".join(f"NOT regexp_full_match(v[{idx[n]}], '[0-9]+')" for n in NUMBER_FIELDS)
    oor = " OR ".join(
        f"(length(ltrim(v[{idx[n]}], '0')) > {len(str(upper_bound(n)))} OR "
        f"TRY_CAST(v[{idx[n]}] AS HUGEINT) > {upper_bound(n)})" for n in NUMBER_FIELDS)

    def bad_ip(i: int) -> str:
        return (f"(NOT regexp_full_match(v[{i}], '[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+') OR "
                f"list_max([TRY_CAST(o AS HUGEINT) FOR o IN string_split(v[{i}], '.')]) > 255)")
    ip = f"{bad_ip(idx['ip_string1'])} OR {bad_ip(idx['ip_string2'])}"
    return (_flow_sql_fields() + f"""
, checked AS (
  SELECT file_name, line_no,
    CASE WHEN len(string_split(regexp_replace(regexp_replace(raw_line, '\\r$', ''),
                                              '"[^"]*"', 'Q', 'g'), ',')) <> 27 THEN 'field_count'
         WHEN {empty} THEN 'empty_field'
         WHEN {nan} THEN 'not_a_number'
         WHEN {oor} THEN 'out_of_range'
         WHEN {ip} THEN 'bad_ip' END AS reason
  FROM (SELECT f.*, c.line AS raw_line FROM fields f
        JOIN flow_csv c USING (file_name, line_no))
)
SELECT file_name, line_no, reason FROM checked WHERE reason IS NOT NULL""")


FLOW_PROBLEMS_SQL = _flow_problem_sql()

FLOW_TIME_SUMMARY_SQL = (_flow_sql_fields() + r"""
, t AS (
  SELECT CASE WHEN regexp_full_match(v[1], '[0-9]{14}')
              THEN try_strptime(v[1], '%Y%m%d%H%M%S') END AS t
  FROM fields
)
SELECT count(*) AS records, count(t) AS valid_times,
       count(*) - count(t) AS invalid_times,
       min(t) AS first_time, max(t) AS last_time
FROM t""")


def source_summary(records: DataFrame) -> DataFrame:
    """Per source address: flows, distinct destinations, bytes, real-time span.

    Flows are summed per pair of addresses first, so a busy source is spread
    over its destinations, and their exact number is a plain count.
    """
    t = real_flow_time("timestamp")
    return (records.where(F.col("ip_string1").isNotNull())
            .groupBy(F.col("ip_string1").alias("source_ip"), "ip_string2")
            .agg(F.count(F.lit(1)).alias("flows"), F.sum("data_length_bytes_uint16").alias("bytes"),
                 F.min(t).alias("first_time"), F.max(t).alias("last_time"))
            .groupBy("source_ip")
            .agg(F.sum("flows").alias("flows"), F.count("ip_string2").alias("destinations"),
                 F.sum("bytes").alias("bytes"), F.min("first_time").alias("first_time"),
                 F.max("last_time").alias("last_time")))


def flow_source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic per source address from the landed flow lines."""
    return source_summary(parse_flow_lines(flow_lines(spark, data_dir)))


# Cross-check SQL for flow_source_summary.
FLOW_SOURCE_SUMMARY_SQL = ("WITH r AS (" + FLOW_RECORDS_SQL + """)
SELECT ip_string1 AS source_ip, count(*) AS flows, count(DISTINCT ip_string2) AS destinations,
       sum(data_length_bytes_uint16) AS bytes,
       min(CASE WHEN regexp_full_match("timestamp", '[0-9]{14}')
                THEN try_strptime("timestamp", '%Y%m%d%H%M%S') END) AS first_time,
       max(CASE WHEN regexp_full_match("timestamp", '[0-9]{14}')
                THEN try_strptime("timestamp", '%Y%m%d%H%M%S') END) AS last_time
FROM r WHERE ip_string1 IS NOT NULL GROUP BY ip_string1""")


def convert_flow_files(spark: SparkSession, paths, out: str, lossless: bool = False) -> DataFrame:
    """Convert flow CSV files on storage, one output folder per source file.

    One job reads every file (explicit schema, header skipped per file) and
    writes Parquet partitioned by ``source_file``; rows never move between
    files and no shuffle is involved.
    """
    records = read_flow_csv(spark, paths, lossless=lossless, with_file=True)
    records = records.withColumn("source_file", base_name("file_name")).drop("file_name")
    write_parquet(records, out, ["source_file"])
    return spark.read.parquet(out).select("source_file", *FLOW_NAMES)
