"""Runs of trouble in service logs, separated by quiet time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUIET_MINUTES = 60


def log_incidents(logs: DataFrame, quiet_minutes: int = QUIET_MINUTES) -> DataFrame:
    """``source, started_at, ended_at, lines, errors, first_error`` of every incident in ``logs``.

    ``logs`` has ``source, ts, level, message``.  Lines of level ERROR or WARN, in any case, belong to one
    incident while none comes more than ``quiet_minutes`` after the one before.  Equal rows count once.

    Two lines in the same stretch of the clock that is ``quiet_minutes`` long always belong together, so lines are
    first summed per source and stretch.  Only these few sums are put in order, however busy a source is.
    """
    quiet = quiet_minutes * 60 * 1_000_000
    level = F.upper("level")
    lines = logs.where(level.isin("ERROR", "WARN")).select("source", "ts", "level", "message").distinct()
    error = F.when(level == "ERROR", F.struct("ts", "message"))
    stretches = (lines.groupBy("source", F.floor(F.unix_micros("ts") / quiet).alias("stretch"))
                 .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count("*").alias("lines"),
                      F.count(error).alias("errors"), F.min(error).alias("first")))
    in_order = Window.partitionBy("source").orderBy("stretch")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    return (stretches.withColumn("starts", F.coalesce(pause > quiet, F.lit(True)).cast("int"))
            .withColumn("incident", F.sum("starts").over(in_order))
            .groupBy("source", "incident")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum("lines").alias("lines"), F.sum("errors").alias("errors"), F.min("first").alias("first"))
            .select("source", "started_at", "ended_at", "lines", "errors", F.col("first.message").alias("first_error")))
