"""Telemetry jobs: typed readings, external tables, format conversion,
profiles and count reconciliation over the all-text ``telemetry`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepipe.functions.numbers import integer_or_null, number_or_null, strip_space
from lakepipe.functions.times import layout_utc_time
from lakepipe.operators.profile import reconcile_counts, table_profile as profile_of
from lakepipe.plans.tables import count_reconcile_versioned
from lakepipe.session import read_table, table_path, work_dir
from lakepipe.sources.catalog import declare_external_table

TELEMETRY_TEXT_SCHEMA = ("datetime string, machineid string, volt string, rotate string, "
                         "pressure string, vibration string")
TELEMETRY_TEXT_COLUMNS = ["datetime", "machineid", "volt", "rotate", "pressure", "vibration"]
READING_COLUMNS = ["volt", "rotate", "pressure", "vibration"]

def reading_time(text: Column) -> Column:
    """First accepted layout that parses, as UTC; NULL otherwise, never an error."""
    return layout_utc_time(text)


def typed_readings(telemetry: DataFrame) -> DataFrame:
    """``(machine_id, reading_time, volt, rotate, pressure, vibration)``."""
    return telemetry.select(
        integer_or_null(strip_space("machineid"), "bigint").alias("machine_id"),
        reading_time(F.col("datetime")).alias("reading_time"),
        *[number_or_null(c).alias(c) for c in READING_COLUMNS])


def telemetry_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_readings(read_table(spark, data_dir, "telemetry"))


EXTERNAL_TABLE_NAME = "telemetry"


def external_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The telemetry files declared as an all-text external table, read by name."""
    return declare_external_table(spark, EXTERNAL_TABLE_NAME, table_path(data_dir, "telemetry"),
                                  TELEMETRY_TEXT_SCHEMA)


def convert(spark: SparkSession, src: str, src_format: str, dst: str, dst_format: str,
            read_options: dict | None = None, write_options: dict | None = None) -> None:
    """Copy a dataset between storage formats, replacing the target."""
    (spark.read.format(src_format).options(**(read_options or {})).load(src)
     .write.format(dst_format).options(**(write_options or {})).mode("overwrite").save(dst))


def convert_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry Parquet to JSON lines, read back with the all-text schema."""
    dst = work_dir(spark, "telemetry-json")
    convert(spark, table_path(data_dir, "telemetry"), "parquet", dst, "json",
            write_options={"ignoreNullFields": "false"})
    return spark.read.schema(TELEMETRY_TEXT_SCHEMA).json(dst)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and per-column type and non-NULL count of telemetry."""
    return profile_of(read_table(spark, data_dir, "telemetry"))


def count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry counted as a folder, through a declared table, and as a
    versioned table filled by one append; ``agree`` when all match."""
    folder = read_table(spark, data_dir, "telemetry")
    external = external_table(spark, data_dir)
    versioned = count_reconcile_versioned(spark, folder)
    return reconcile_counts({"folder": folder, "external": external, "versioned": versioned})


# ---------------------------------------------------------------------------
# Cross-check SQL (DuckDB) for the telemetry jobs.
TELEMETRY_ROWS_SQL = ("SELECT datetime, machineid, volt, rotate, pressure, vibration "
                      "FROM telemetry")


def _duck_number(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, "
            f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


TYPED_READINGS_SQL = f"""
SELECT CASE WHEN regexp_full_match(regexp_replace(machineid, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(machineid, '^\\s+|\\s+$', '', 'g') AS BIGINT) END AS machine_id,
       coalesce(
         CASE WHEN regexp_full_match(datetime, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
              THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END,
         CASE WHEN regexp_full_match(datetime, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z')
              THEN try_strptime(datetime, '%Y-%m-%dT%H:%M:%SZ') END,
         CASE WHEN regexp_full_match(datetime, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}} (AM|PM)')
              THEN try_strptime(datetime, '%m/%d/%Y %I:%M:%S %p') END) AS reading_time,
       {_duck_number('volt')} AS volt, {_duck_number('rotate')} AS rotate,
       {_duck_number('pressure')} AS pressure, {_duck_number('vibration')} AS vibration
FROM telemetry"""

TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS column_name, 'string' AS data_type, "
    f"count({c}) AS non_null, count(*) AS rows FROM telemetry"
    for i, c in enumerate(TELEMETRY_TEXT_COLUMNS, start=1))

COUNT_RECONCILE_SQL = " UNION ALL ".join(
    f"SELECT '{s}' AS source, count(*) AS row_count, true AS agree FROM telemetry"
    for s in ("folder", "external", "versioned"))


def hourly_readings(readings: DataFrame) -> DataFrame:
    """Per machine and hour: readings and the mean of each valid measure.

    Repeated rows count once (a key-only hash aggregate drops them);
    readings without a machine or a valid time are left out.
    """
    distinct = readings.distinct()
    valid = distinct.where(F.col("machine_id").isNotNull() & F.col("reading_time").isNotNull())
    return (valid.groupBy("machine_id", F.date_trunc("hour", "reading_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 *[F.avg(c).alias(f"avg_{c}") for c in READING_COLUMNS]))


def telemetry_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-machine rollup of the typed telemetry."""
    return hourly_readings(typed_readings(read_table(spark, data_dir, "telemetry")))


TELEMETRY_HOURLY_SQL = f"""
WITH typed AS ({TYPED_READINGS_SQL}),
d AS (SELECT DISTINCT * FROM typed WHERE machine_id IS NOT NULL AND reading_time IS NOT NULL)
SELECT machine_id, date_trunc('hour', reading_time) AS hour, count(*) AS readings,
       avg(volt) AS avg_volt, avg(rotate) AS avg_rotate, avg(pressure) AS avg_pressure,
       avg(vibration) AS avg_vibration
FROM d GROUP BY ALL"""
