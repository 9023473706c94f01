"""Batch topic consumer: read what is on the topic now, accept each offset
once, land the records as Parquet named by the run's minute, and save the
per-partition marks for the next run."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakepipe import storage
from lakepipe import storage
from lakepipe.operators.offsets import (MARK_SCHEMA, accept_new, high_water_marks,
                                        merge_marks, offset_report)
from lakepipe.sources.topics import MESSAGE_KEY, decode_ingest

LANDING_STAMP = "%Y-%m-%d-%H-%M"


def load_marks(spark: SparkSession, marks_path: str) -> DataFrame | None:
    """The marks saved by the latest run, or ``None`` before the first run."""
    runs = sorted(n for n in storage.list_names(spark, marks_path, dirs_only=True)
                  if n.startswith("run=")
                  and storage.exists(spark, f"{marks_path}/{n}/_SUCCESS"))
    if not runs:
        return None
    return spark.read.schema(MARK_SCHEMA).parquet(f"{marks_path}/{runs[-1]}")


def consume_batch(spark: SparkSession, messages: DataFrame, landing: str, marks_path: str,
                  report_path: str | None = None, run_time: datetime | None = None) -> DataFrame:
    """One consumer run; returns the rows it landed.

    Accepts offsets above the previous run's marks (every offset when there
    are none), decodes id and amount as 64-bit integers, appends the rows to
    ``landing`` partitioned by the run's minute stamp (an earlier landing is
    never overwritten), then saves the merged marks as a new run folder and,
    if asked, the per-partition consumption report.
    """
    run_time = run_time or datetime.now(timezone.utc)
    stamp = run_time.strftime(LANDING_STAMP)
    previous = load_marks(spark, marks_path)
    accepted = accept_new(messages, previous).persist()
    try:
        rows = decode_ingest(accepted, keep=MESSAGE_KEY, wide=True)
        run_id = f"{run_time.strftime('%Y%m%d%H%M%S%f')}"
        (rows.withColumn("_run", F.lit(run_id)).withColumn("batch", F.lit(stamp))
         .write.mode("append").partitionBy("batch", "_run").parquet(landing))
        new_marks = high_water_marks(accepted)
        merged = merge_marks(previous, new_marks) if previous is not None else new_marks
        merged.write.mode("errorifexists").parquet(f"{marks_path}/run={run_id}")
        if report_path:
            offset_report(accepted, previous).write.mode("append").parquet(
                f"{report_path}/run={run_id}")
    finally:
        accepted.unpersist()
    # A run without new messages writes no folder.
    folder = f"{landing}/batch={stamp}/_run={run_id}"
    landed = spark.read.parquet(folder) if storage.exists(spark, folder) else rows.limit(0)
    return landed.select(*MESSAGE_KEY, "id", "name", "address", "amount")
