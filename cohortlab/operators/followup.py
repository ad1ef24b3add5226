"""Time to the next admission, with stays whose follow-up ends early (Kaplan-Meier estimate)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import floor_days_between
from cohortlab.operators.cohort import days_to_next_admission


def followed_stays(cohort: DataFrame, unit_stays: DataFrame, death: DataFrame) -> DataFrame:
    """Each person's cohort encounters with their kidney-injury stage and how long they were followed.

    (person_id, encounter, stage, day, readmitted): `day` is that of the next admission, or
    else that of the person's death or of the latest admission in the data, whichever is
    earlier.  The stage is the encounter's least one, -1 if it has none; negative days are 0.
    """
    stages = cohort.groupBy("encounter").agg(F.coalesce(F.min("kdigo"), F.lit(-1)).alias("stage"))
    stays = cohort.groupBy("person_id", "encounter").agg(F.min("hospital_admission_time").alias("admission"))
    died = death.groupBy("person_id").agg(F.min("death_datetime").alias("died"))
    gaps = days_to_next_admission(unit_stays).select("person_id", "encounter", "gap_days")
    last = unit_stays.agg(F.max("hospital_admission_time")).scalar()
    followed = floor_days_between(F.col("admission"), F.least(F.col("died"), last))
    return (
        stays.join(stages, "encounter")
        .join(gaps, ["person_id", "encounter"], "left")
        .join(died, "person_id", "left")
        .select(
            "person_id", "encounter", "stage",
            F.greatest(F.coalesce("gap_days", followed), F.lit(0)).alias("day"),
            F.col("gap_days").isNotNull().alias("readmitted"),
        )
    )


def free_share_curve(stays: DataFrame) -> DataFrame:
    """(stage, day, at_risk, events, censored, free_share) for each day on which a stay's follow-up ends.

    `at_risk` stays of the stage were followed up to this day or longer; `free_share` is the
    product of 1 - events / at_risk over the days so far.  The windows run over one row per
    day, not per stay.
    """
    days = stays.groupBy("stage", "day").agg(
        F.count(F.when(F.col("readmitted"), 1)).alias("events"), F.count(F.when(~F.col("readmitted"), 1)).alias("censored")
    )
    by_day = Window.partitionBy("stage").orderBy("day")
    left = F.sum(F.col("events") + F.col("censored")).over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    at_risk = days.withColumn("at_risk", left)
    share = F.product(F.lit(1.0) - F.col("events") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("stage", "day", "at_risk", "events", "censored", share.alias("free_share"))
