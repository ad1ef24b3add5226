"""Events during stays, joined by calendar day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def events_during(stays: DataFrame, events: DataFrame) -> DataFrame:
    """Rows of `events` (person_id, time, ...) joined with the person's rows of `stays`
    (person_id, admission, discharge, ...) that contain their time, both ends inclusive.

    Both sides meet by person and calendar day, so only events and stays of the same day are
    compared, and a person with very many of both is spread over many tasks.
    """
    days = F.sequence(F.to_date("admission"), F.to_date("discharge"))
    return (
        stays.where(F.col("discharge") >= F.col("admission"))
        .withColumn("_day", F.explode(days))
        .join(events.where(F.col("time").isNotNull()).withColumn("_day", F.to_date("time")), ["person_id", "_day"])
        .where(F.col("time").between(F.col("admission"), F.col("discharge")))
        .drop("_day")
    )


def stay_intervals(unit_stays: DataFrame) -> DataFrame:
    """Distinct (encounter, person_id, admission, discharge) of the unit rows that have a discharge."""
    return unit_stays.where(F.col("hospital_discharge_time").isNotNull()).select(
        "encounter", "person_id", F.col("hospital_admission_time").alias("admission"), F.col("hospital_discharge_time").alias("discharge")
    ).distinct()
