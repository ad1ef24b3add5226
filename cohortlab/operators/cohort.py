"""Cohort: kidney-injury encounters with a 30-day readmission label.

Steps, each a DataFrame -> DataFrame function:

* `encounter_table`      one row per hospital encounter from the unit-stay export
* `readmission_labels`   encounters whose next encounter (by number) starts within the window
* `aki_condition_rows`   kidney-injury diagnoses of persons with a stay
* `aki_encounters`       encounters linked to such a diagnosis by visit or by time
* `in_stay_death_encounters`  kidney-injury encounters during which the patient died
* `labelled_unit_rows`   unit rows of kidney-injury encounters with their label
* `final_cohort`         the same without encounters that end in death

An encounter normally belongs to one person.  If the export lists it under
several, it counts for each of them: it stands in the sequence of each, and a
diagnosis or death of any of them is one of the encounter.  Where a result has
room for one person only, it names the smallest id.

No step forms all pairs of rows of one person: the visit link is an
equi-join on (person, visit), and every time-window link is an ordered scan
(`operators.scan`), linear in the rows of a person however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import floor_days_between, micros_between
from cohortlab.operators.scan import By, first_event_at_or_after, next_row

_DAY_MICROS = 86_400_000_000

UNIT_COLUMNS = [
    "person_id", "encounter", "visit_occurrence_id", "hospital_admission_time",
    "hospital_discharge_time", "careunit", "kdigo", "hospital_admission",
]


def encounter_table(unit_stays: DataFrame) -> DataFrame:
    """One row per encounter: its person, visit, times, stage, admission flag and unit-row count.

    The attributes are equal on all unit rows of an encounter; `max` picks that
    value and keeps NULL only when every row is NULL.  Exactly repeated rows are
    counted in `num_units`.  Of several persons, the smallest id is named.
    """
    return unit_stays.groupBy("encounter").agg(
        F.min("person_id").alias("person_id"),
        F.max("visit_occurrence_id").alias("visit_occurrence_id"),
        F.max("hospital_admission_time").alias("hospital_admission_time"),
        F.max("hospital_discharge_time").alias("hospital_discharge_time"),
        F.max("kdigo").alias("kdigo"),
        F.max("hospital_admission").alias("hospital_admission"),
        F.count(F.lit(1)).alias("num_units"),
    )


def person_encounters(unit_stays: DataFrame) -> DataFrame:
    """Distinct (person, encounter) pairs with their earliest admission time."""
    return unit_stays.groupBy("person_id", "encounter").agg(
        F.min("hospital_admission_time").alias("hospital_admission_time")
    )


def next_encounters(unit_stays: DataFrame) -> DataFrame:
    """Each (person, encounter) with the same person's next encounter by number and its admission."""
    return next_row(
        person_encounters(unit_stays),
        ["person_id"],
        [By("encounter")],
        {"next_encounter": "encounter", "next_admission_time": "hospital_admission_time"},
    )


def days_to_next_admission(unit_stays: DataFrame) -> DataFrame:
    """Per person and encounter with a next encounter: that encounter and the whole days between the admissions."""
    return next_encounters(unit_stays).where(F.col("next_encounter").isNotNull()).select(
        "encounter", "person_id", "next_encounter",
        floor_days_between(F.col("hospital_admission_time"), F.col("next_admission_time")).alias("gap_days"),
    )


def readmission_labels(unit_stays: DataFrame, window_days: int = 30) -> DataFrame:
    """Persons' encounters whose next encounter (by number) is admitted within `window_days` whole days.

    The gap is floored to whole days, so the test is
    admission(next) < admission(this) + (window_days + 1) days; a next encounter
    admitted earlier (negative gap) counts.
    """
    nxt = next_encounters(unit_stays)
    gap = micros_between(F.col("hospital_admission_time"), F.col("next_admission_time"))
    return nxt.where(gap < F.lit((window_days + 1) * _DAY_MICROS)).select(
        "person_id", "encounter", F.lit(1).alias("readmission")
    )


def aki_condition_rows(conditions: DataFrame, unit_stays: DataFrame, codes: tuple[int, ...]) -> DataFrame:
    """Diagnosis rows with a kidney-injury code, of persons who have at least one unit stay.

    The code filter reaches the parquet scan; the person filter is a semi join.
    """
    persons = unit_stays.select("person_id").where(F.col("person_id").isNotNull())
    return conditions.where(F.col("condition_concept_id").isin(list(codes))).join(
        persons, "person_id", "left_semi"
    ).select(
        "condition_occurrence_id", "person_id", "condition_concept_id", "condition_start_datetime",
        "condition_end_datetime", "visit_occurrence_id", "condition_source_value",
    )


def aki_encounters(unit_stays: DataFrame, aki_conditions: DataFrame) -> DataFrame:
    """Encounters with a kidney-injury diagnosis of the same person either on the
    same visit, or starting inside the stay (both ends inclusive)."""
    by_visit = (
        unit_stays.select("encounter", "person_id", "visit_occurrence_id")
        .where(F.col("visit_occurrence_id").isNotNull())
        .join(
            aki_conditions.select("person_id", "visit_occurrence_id").where(
                F.col("visit_occurrence_id").isNotNull()
            ),
            ["person_id", "visit_occurrence_id"],
            "left_semi",
        )
        .select("encounter")
    )
    stays = unit_stays.select(
        "encounter", "person_id", "hospital_admission_time", "hospital_discharge_time"
    ).where(F.col("hospital_discharge_time").isNotNull()).distinct()
    starts = aki_conditions.select("person_id", "condition_start_datetime").distinct()
    probed = first_event_at_or_after(
        stays, starts, "person_id", "hospital_admission_time", "condition_start_datetime", "_first_dx"
    )
    by_time = probed.where(F.col("_first_dx") <= F.col("hospital_discharge_time")).select("encounter")
    return by_visit.unionByName(by_time).distinct()


def in_stay_death_encounters(unit_stays: DataFrame, aki: DataFrame, death: DataFrame) -> DataFrame:
    """Kidney-injury encounters with a death time of a person of theirs inside the stay (inclusive)."""
    stays = (
        unit_stays.join(aki, "encounter", "left_semi")
        .select("encounter", "person_id", "hospital_admission_time", "hospital_discharge_time")
        .where(F.col("hospital_discharge_time").isNotNull())
        .distinct()
    )
    deaths = death.select("person_id", "death_datetime").where(F.col("death_datetime").isNotNull()).distinct()
    probed = first_event_at_or_after(
        stays, deaths, "person_id", "hospital_admission_time", "death_datetime", "_first_death"
    )
    return (
        probed.where(F.col("_first_death") <= F.col("hospital_discharge_time"))
        .groupBy("encounter")
        .agg(F.min("person_id").alias("person_id"))
    )


def labelled_unit_rows(unit_stays: DataFrame, aki: DataFrame, labels: DataFrame) -> DataFrame:
    """Unit rows of kidney-injury encounters with readmission 1/0 (repeated rows stay repeated)."""
    label_of = aki.join(labels.select("encounter", "readmission").distinct(), "encounter", "left").select(
        "encounter", F.coalesce(F.col("readmission"), F.lit(0)).cast("int").alias("readmission")
    )
    return unit_stays.join(label_of, "encounter", "inner").select(*UNIT_COLUMNS, "readmission")


def final_cohort(labelled: DataFrame, deaths_in_stay: DataFrame) -> DataFrame:
    """Labelled unit rows without the encounters that ended in death."""
    return labelled.join(deaths_in_stay.select("encounter"), "encounter", "left_anti").select(
        *UNIT_COLUMNS, "readmission"
    )


def cohort_id_sets(cohort: DataFrame) -> DataFrame:
    """Distinct non-null persons (kind 'person') and visits (kind 'visit') of the cohort."""
    persons = cohort.select(F.lit("person").alias("kind"), F.col("person_id").alias("id"))
    visits = cohort.select(F.lit("visit").alias("kind"), F.col("visit_occurrence_id").alias("id"))
    return persons.unionByName(visits).where(F.col("id").isNotNull()).distinct()


def cohort_summary(cohort: DataFrame, planned_visits: DataFrame) -> DataFrame:
    """Headline counts of the cohort in one row."""
    planned = planned_visits.where(F.col("visit_occurrence_id").isNotNull()).select(
        "visit_occurrence_id", F.lit(True).alias("_planned")
    ).distinct()
    flagged = cohort.join(planned, "visit_occurrence_id", "left")
    readmitted = F.when(F.col("readmission") == 1, F.col("encounter"))
    return flagged.agg(
        F.count(F.lit(1)).alias("unit_rows"),
        F.count_distinct("encounter").alias("encounters"),
        F.count_distinct("person_id").alias("persons"),
        F.count_distinct("visit_occurrence_id").alias("visits"),
        F.count_distinct(readmitted).alias("readmitted"),
        F.count_distinct(F.when(F.col("_planned").isNull(), readmitted)).alias("readmitted_unplanned"),
    )


def unit_stays_validation(unit_stays: DataFrame) -> DataFrame:
    """Per (encounter, problem): the number of unit rows showing a defect.

    Problems: discharge_missing, discharge_before_admission, visit_missing,
    careunit_missing, repeated_row (surplus copies of an identical row).
    """
    flags = {
        "discharge_missing": F.col("hospital_discharge_time").isNull(),
        "discharge_before_admission": F.col("hospital_discharge_time") < F.col("hospital_admission_time"),
        "visit_missing": F.col("visit_occurrence_id").isNull(),
        "careunit_missing": F.col("careunit").isNull(),
    }
    per_row = unit_stays.select(
        "encounter", "person_id",
        F.explode(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags.items()])).alias("problem"),
    ).where(F.col("problem").isNotNull())
    simple = per_row.groupBy("encounter", "problem").agg(
        F.min("person_id").alias("person_id"), F.count(F.lit(1)).alias("rows")
    )
    repeats = (
        unit_stays.groupBy(*UNIT_COLUMNS).count()
        .where(F.col("count") > 1)
        .groupBy("encounter")
        .agg(F.min("person_id").alias("person_id"), F.sum(F.col("count") - 1).alias("rows"))
        .select("encounter", F.lit("repeated_row").alias("problem"), "person_id", "rows")
    )
    return simple.unionByName(repeats).select("encounter", "person_id", "problem", "rows")


def defective_unit_rows(unit_stays: DataFrame) -> DataFrame:
    """The unit rows that show any defect, for a quarantine table; of repeated rows the surplus copies."""
    bad = F.coalesce(
        F.col("hospital_discharge_time").isNull()
        | (F.col("hospital_discharge_time") < F.col("hospital_admission_time"))
        | F.col("visit_occurrence_id").isNull()
        | F.col("careunit").isNull(),
        F.lit(False),
    )
    surplus = (
        unit_stays.where(~bad).groupBy(*UNIT_COLUMNS).count().where(F.col("count") > 1)
        .select(*UNIT_COLUMNS, F.explode(F.sequence(F.lit(2), F.col("count"))))
    )
    return unit_stays.where(bad).select(*UNIT_COLUMNS).unionByName(surplus.select(*UNIT_COLUMNS))
