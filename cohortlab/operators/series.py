"""Daily series of numeric measurements over each stay, for models that read time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import floor_days_between


def stay_bounds(cohort: DataFrame) -> DataFrame:
    """(encounter, visit_occurrence_id, admission, discharge): the least non-null value of each over its unit rows."""
    return cohort.groupBy("encounter").agg(
        F.min("visit_occurrence_id").alias("visit_occurrence_id"),
        F.min("hospital_admission_time").alias("admission"),
        F.min("hospital_discharge_time").alias("discharge"),
    )


def measurement_day_series(measurements: DataFrame, cohort: DataFrame) -> DataFrame:
    """(encounter, measurement_concept_id, day, mean_value, n_values) for each day from the first value to discharge.

    Day 0 is the first 24 hours of the stay.  A day without values carries the mean of the
    latest day that has some, with n_values 0.  Values outside the stay don't count, and
    neither do copies of a row.  Means are taken before days are filled in, and each day with
    values fills the gap up to the next one, so nothing has to be looked up backwards.
    """
    values = (
        measurements.where(F.col("value_as_number").isNotNull() & F.col("measurement_datetime").isNotNull())
        .select("measurement_id", "visit_occurrence_id", "measurement_concept_id", "measurement_datetime", "value_as_number")
        .dropDuplicates(["measurement_id"])
    )
    inside = values.join(stay_bounds(cohort), "visit_occurrence_id").where(
        F.col("measurement_datetime").between(F.col("admission"), F.col("discharge"))
    )
    daily = inside.groupBy(
        "encounter", "measurement_concept_id", floor_days_between(F.col("admission"), F.col("measurement_datetime")).alias("first")
    ).agg(
        F.avg("value_as_number").alias("mean_value"), F.count("*").alias("n_values"),
        F.first(floor_days_between(F.col("admission"), F.col("discharge"))).alias("last_day"),
    )
    series = Window.partitionBy("encounter", "measurement_concept_id").orderBy("first")
    until = F.coalesce(F.lead("first").over(series) - 1, F.col("last_day"))
    filled = daily.withColumn("until", until).withColumn("day", F.explode(F.sequence("first", "until")))
    return filled.select(
        "encounter", "measurement_concept_id", F.col("day").cast("int").alias("day"), "mean_value",
        F.when(F.col("day") == F.col("first"), F.col("n_values")).otherwise(F.lit(0)).cast("long").alias("n_values"),
    )
