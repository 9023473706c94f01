"""Jobs that look for trouble in logs and sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakepipe.operators import alerts, incidents
from lakepipe.plans.telemetry import READING_COLUMNS, TYPED_READINGS_SQL, typed_readings
from lakepipe.session import read_table


def log_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents of every service in ``app_logs``, an hour of quiet apart."""
    return incidents.log_incidents(read_table(spark, data_dir, "app_logs"))


def machine_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of ``telemetry`` far from the same machine's week before."""
    return alerts.machine_alerts(typed_readings(read_table(spark, data_dir, "telemetry")), READING_COLUMNS)


# ---------------------------------------------------------------------------
# Cross-check SQL (DuckDB): incidents line by line, baselines by a join.
LOG_INCIDENTS_SQL = """
WITH l AS (SELECT DISTINCT source, ts, level, message FROM app_logs WHERE upper(level) IN ('ERROR', 'WARN')),
s AS (SELECT *, CASE WHEN ts - lag(ts) OVER w <= INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS starts
      FROM l WINDOW w AS (PARTITION BY source ORDER BY ts)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY source ORDER BY ts RANGE UNBOUNDED PRECEDING) AS incident FROM s)
SELECT source, min(ts) AT TIME ZONE 'UTC' AS started_at, max(ts) AT TIME ZONE 'UTC' AS ended_at, count(*) AS lines,
       count(*) FILTER (upper(level) = 'ERROR') AS errors,
       first(message ORDER BY ts, message) FILTER (upper(level) = 'ERROR') AS first_error
FROM n GROUP BY source, incident"""

MACHINE_ALERTS_SQL = f"""
WITH t AS ({TYPED_READINGS_SQL}),
r AS (SELECT DISTINCT machine_id, reading_time, sensor, value
      FROM t UNPIVOT (value FOR sensor IN ({", ".join(READING_COLUMNS)}))
      WHERE machine_id IS NOT NULL AND reading_time IS NOT NULL)
SELECT r.machine_id, r.reading_time, r.sensor, r.value, avg(b.value) AS baseline_mean,
       stddev_samp(b.value) AS baseline_stddev
FROM r JOIN r b ON b.machine_id = r.machine_id AND b.sensor = r.sensor AND b.reading_time < r.reading_time
               AND b.reading_time >= r.reading_time - INTERVAL 7 DAY
GROUP BY ALL
HAVING count(*) >= 10 AND min(b.value) < max(b.value) AND abs(r.value - avg(b.value)) > 3 * stddev_samp(b.value)"""
