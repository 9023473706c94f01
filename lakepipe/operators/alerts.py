"""Sensor readings that stand out from the same machine's recent past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BASELINE_DAYS = 7
LEAST_READINGS = 10
LEAST_DEVIATIONS = 3.0


def machine_alerts(readings: DataFrame, sensors: list[str], days: int = BASELINE_DAYS,
                   least_readings: int = LEAST_READINGS, deviations: float = LEAST_DEVIATIONS) -> DataFrame:
    """``machine_id, reading_time, sensor, value, baseline_mean, baseline_stddev`` of unusual readings.

    ``readings`` has ``machine_id, reading_time`` and a column for each of ``sensors``; equal readings count
    once.  A reading is compared with those of the ``days`` before its time, the first moment included and its own
    excluded, if there are ``least_readings`` of them and they are not all alike.

    Each series is cut into periods of ``days``.  A period is worked on together with the one before it,
    which holds all that its readings are compared with, so no task needs a whole series.
    """
    span = days * 86_400 * 1_000_000
    values = (readings.where("machine_id IS NOT NULL AND reading_time IS NOT NULL")
              .unpivot(["machine_id", "reading_time"], sensors, "sensor", "value").where("value IS NOT NULL").distinct())
    at = F.unix_micros("reading_time")
    period = F.floor(at / span)
    placed = values.select("*", at.alias("at"), F.inline(F.array(
        F.struct(period.alias("period"), F.lit(True).alias("judged")),
        F.struct((period + 1).alias("period"), F.lit(False).alias("judged")))))
    before = Window.partitionBy("machine_id", "sensor", "period").orderBy("at").rangeBetween(-span, -1)
    return (placed.withColumns({"baseline": F.count("*").over(before), "baseline_mean": F.avg("value").over(before),
                                "baseline_stddev": F.stddev_samp("value").over(before)})
            .where(F.col("judged") & (F.col("baseline") >= least_readings) & (F.col("baseline_stddev") > 0)
                   & (F.abs(F.col("value") - F.col("baseline_mean")) > deviations * F.col("baseline_stddev")))
            .select("machine_id", "reading_time", "sensor", "value", "baseline_mean", "baseline_stddev"))
