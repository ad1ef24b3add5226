"""Pairs of similar patients with and without kidney injury."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.cohort import person_encounters
from cohortlab.operators.scan import By, first_event_at_or_after, running_sum

_GROUP = ["gender_concept_id", "decade", "year"]


def survived_stays(unit_stays: DataFrame, death: DataFrame) -> DataFrame:
    """(person_id, encounter, admission) without stays during which the person died."""
    intervals = unit_stays.where(F.col("hospital_discharge_time").isNotNull()).select(
        "person_id", "encounter", "hospital_admission_time", "hospital_discharge_time"
    ).distinct()
    deaths = death.where(F.col("death_datetime").isNotNull()).select("person_id", "death_datetime").distinct()
    probed = first_event_at_or_after(intervals, deaths, "person_id", "hospital_admission_time", "death_datetime", "died")
    fatal = probed.where(F.col("died") <= F.col("hospital_discharge_time"))
    return person_encounters(unit_stays).withColumnRenamed("hospital_admission_time", "admission").join(
        fatal, ["person_id", "encounter"], "left_anti"
    )


def _first_stays(stays: DataFrame, person: DataFrame) -> DataFrame:
    """Each known person's first stay, with its matching group and its rank by admission in the group."""
    first = stays.groupBy("person_id").agg(F.min(F.struct("admission", "encounter")).alias("s")).select("person_id", "s.*")
    grouped = first.join(person, "person_id").select(
        "person_id", "encounter", "admission", "gender_concept_id",
        F.floor(F.col("year_of_birth") / 10).alias("decade"), F.year("admission").alias("year"),
    )
    return running_sum(
        grouped, _GROUP, [By("admission"), By("person_id")], {"rank": F.lit(1)}, period=F.date_trunc("day", "admission")
    )


def matched_stays(unit_stays: DataFrame, aki_encounters: DataFrame, death: DataFrame, person: DataFrame, labels: DataFrame) -> DataFrame:
    """(case_person_id, case_encounter, control_person_id, control_encounter, case_readmitted, control_readmitted).

    Cases are persons' first stays with kidney injury, controls first stays of persons who never
    had one.  Within gender, decade of birth and year of admission, the first case is paired
    with the first control, and so on; nobody is in two pairs.
    """
    stays = survived_stays(unit_stays, death)
    injured = unit_stays.join(aki_encounters, "encounter", "left_semi").select("person_id")
    cases = _first_stays(stays.join(aki_encounters, "encounter", "left_semi"), person)
    controls = _first_stays(stays.join(injured, "person_id", "left_anti"), person)
    readmitted = labels.select("person_id", "encounter", F.lit(1).alias("readmitted")).distinct()

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.join(readmitted, ["person_id", "encounter"], "left").select(
            *_GROUP, "rank", F.col("person_id").alias(f"{name}_person_id"), F.col("encounter").alias(f"{name}_encounter"),
            F.coalesce("readmitted", F.lit(0)).alias(f"{name}_readmitted"),
        )

    return side(cases, "case").join(side(controls, "control"), [*_GROUP, "rank"]).select(
        "case_person_id", "case_encounter", "control_person_id", "control_encounter", "case_readmitted", "control_readmitted"
    )
