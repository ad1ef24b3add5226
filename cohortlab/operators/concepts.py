"""Common concepts and cohort extracts.

A concept becomes a feature when it is recorded for a large enough share of
the cohort: observation concepts over cohort persons, measurement, procedure
and condition concepts over cohort visits.  Counting is distinct-then-count
(partial aggregation on both steps), the denominator is a one-row aggregate,
and the id sets never leave the cluster: every restriction to the cohort is a
semi join against a DataFrame of ids.

"Has a value" follows the source tables' conventions: a NaN number, a 0
("no concept") value concept and an empty string all count as a value.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import nan_to_null


@dataclass(frozen=True)
class Domain:
    name: str
    concept: str
    unit: str  # 'person_id' or 'visit_occurrence_id'


OBSERVATION = Domain("observation", "observation_concept_id", "person_id")
MEASUREMENT = Domain("measurement", "measurement_concept_id", "visit_occurrence_id")
PROCEDURE = Domain("procedure", "procedure_concept_id", "visit_occurrence_id")
CONDITION = Domain("condition", "condition_concept_id", "visit_occurrence_id")
DOMAINS = (OBSERVATION, MEASUREMENT, PROCEDURE, CONDITION)


def cohort_persons(cohort: DataFrame) -> DataFrame:
    return cohort.select("person_id").where(F.col("person_id").isNotNull()).distinct()


def cohort_visits(cohort: DataFrame) -> DataFrame:
    return cohort.select("visit_occurrence_id").where(F.col("visit_occurrence_id").isNotNull()).distinct()


def qualifying_rows(domain: Domain, rows: DataFrame, cohort: DataFrame) -> DataFrame:
    """Rows of one domain that belong to the cohort and carry a value where the domain needs one."""
    if domain is OBSERVATION:
        rows = rows.where(
            F.col("value_as_string").isNotNull()
            | F.col("value_as_concept_id").isNotNull()
            | F.col("value_as_number").isNotNull()
        )
        return rows.join(cohort_persons(cohort), "person_id", "left_semi")
    if domain is MEASUREMENT:
        rows = rows.where(F.col("value_as_concept_id").isNotNull() | F.col("value_as_number").isNotNull())
    rows = rows.where(F.col("visit_occurrence_id").isNotNull())
    return rows.join(cohort_visits(cohort), "visit_occurrence_id", "left_semi")


def _denominator(domain: Domain, cohort: DataFrame) -> Column:
    """Number of cohort persons or visits, as a scalar subquery (computed once, no join)."""
    ids = cohort_persons(cohort) if domain.unit == "person_id" else cohort_visits(cohort)
    return ids.agg(F.count(F.lit(1))).scalar()


def concept_prevalence(domain: Domain, rows: DataFrame, cohort: DataFrame, approximate: float | None = None) -> DataFrame:
    """(concept, units, frequency) for every concept with a qualifying row.

    `units` counts distinct cohort persons or visits; frequency = units / all
    cohort persons or visits.  With `approximate` set, units come from a
    HyperLogLog sketch of that relative standard deviation.
    """
    q = qualifying_rows(domain, rows, cohort).select(domain.concept, domain.unit)
    if approximate:
        counted = q.groupBy(domain.concept).agg(F.approx_count_distinct(domain.unit, approximate).alias("units"))
    else:
        counted = q.distinct().groupBy(domain.concept).agg(F.count(F.lit(1)).alias("units"))
    return counted.select(
        F.col(domain.concept).cast("bigint").alias(domain.concept),
        F.col("units").cast("bigint").alias("units"),
        (F.col("units") / _denominator(domain, cohort)).alias("frequency"),
    )


def common_concepts(domain: Domain, rows: DataFrame, cohort: DataFrame, threshold: float) -> DataFrame:
    """Concepts of one domain whose cohort frequency reaches `threshold`."""
    prev = concept_prevalence(domain, rows, cohort)
    return prev.where(F.col("frequency") >= F.lit(threshold)).select(domain.concept, "frequency")


def all_domains(frames: dict[str, DataFrame], cohort: DataFrame, thresholds: dict[str, float] | None) -> DataFrame:
    """Prevalence (thresholds None) or common concepts of the four domains in one long table."""
    parts = []
    for d in DOMAINS:
        prev = concept_prevalence(d, frames[d.name], cohort)
        if thresholds is not None:
            prev = prev.where(F.col("frequency") >= F.lit(thresholds[d.name]))
        parts.append(prev.select(F.lit(d.name).alias("domain"), F.col(d.concept).alias("concept_id"), "units", "frequency"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- extracts ------------------------------------------------------------------------------


def _common(common: DataFrame, domain: Domain) -> DataFrame:
    # the common-concept list is bounded by the concept vocabulary, not by the data
    return F.broadcast(common.select(domain.concept).distinct())


def extract_observations(observation: DataFrame, cohort: DataFrame, common: DataFrame) -> DataFrame:
    q = qualifying_rows(OBSERVATION, observation, cohort).join(_common(common, OBSERVATION), OBSERVATION.concept, "left_semi")
    return q.select(
        "observation_id", "person_id", "observation_concept_id", "observation_datetime",
        nan_to_null(F.col("value_as_number")).alias("value_as_number"), "value_as_string",
        "value_as_concept_id", "unit_concept_id", "visit_occurrence_id",
    )


def extract_measurements(measurement: DataFrame, cohort: DataFrame, common: DataFrame) -> DataFrame:
    q = qualifying_rows(MEASUREMENT, measurement, cohort).join(_common(common, MEASUREMENT), MEASUREMENT.concept, "left_semi")
    return q.select(
        "measurement_id", "person_id", "measurement_concept_id", "measurement_datetime",
        nan_to_null(F.col("value_as_number")).alias("value_as_number"), "value_as_concept_id",
        "unit_concept_id", "visit_occurrence_id",
    )


def extract_procedures(procedure: DataFrame, cohort: DataFrame, common: DataFrame) -> DataFrame:
    q = qualifying_rows(PROCEDURE, procedure, cohort).join(_common(common, PROCEDURE), PROCEDURE.concept, "left_semi")
    return q.select(
        "procedure_occurrence_id", "person_id", "procedure_concept_id", "procedure_datetime", "visit_occurrence_id"
    )


def extract_conditions(condition: DataFrame, cohort: DataFrame, common: DataFrame) -> DataFrame:
    q = qualifying_rows(CONDITION, condition, cohort).join(_common(common, CONDITION), CONDITION.concept, "left_semi")
    return q.select(
        "condition_occurrence_id", "person_id", "condition_concept_id", "condition_start_datetime",
        "condition_end_datetime", "visit_occurrence_id",
    )


def extract_demographics(person: DataFrame, cohort: DataFrame) -> DataFrame:
    return person.join(cohort_persons(cohort), "person_id", "left_semi").select(
        "person_id", "gender_concept_id", "year_of_birth", "race_concept_id", "ethnicity_concept_id", "location_id"
    )


def measurement_row_kinds(measurement: DataFrame, unit_stays: DataFrame, task_rows: int = 500_000) -> DataFrame:
    """Measurement rows of visits that have a unit stay, by kind of value.

    A task sorts and counts the rows of its visits in memory, so there is one for about every
    `task_rows` rows, however few partitions a shuffle has otherwise.
    """
    visits = unit_stays.select("visit_occurrence_id").where(F.col("visit_occurrence_id").isNotNull()).distinct()
    tasks = math.ceil(max(measurement.count(), 1) / task_rows)
    rows = measurement.where(F.col("visit_occurrence_id").isNotNull()).repartition(tasks, "visit_occurrence_id")
    rows = rows.join(visits, "visit_occurrence_id", "left_semi")
    numeric = F.col("value_as_number").isNotNull() & ~F.isnan("value_as_number")
    categorical = F.col("value_as_concept_id").isNotNull() & (F.col("value_as_concept_id") != 0)
    kind = F.when(numeric, "numeric").when(categorical, "categorical").otherwise("no_value")
    return rows.withColumn("kind", kind).groupBy("kind").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("measurement_datetime").isNull(), 1)).alias("null_time"),
        F.count_distinct("visit_occurrence_id", "measurement_concept_id").alias("groups"),
    )
