"""Everything recorded during a stay as one ordered list of codes, for sequence models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import code_text, floor_days_between
from cohortlab.operators.intervals import events_during


def _code(kind: str, concept: str, value: Column | None = None) -> Column:
    """'<kind>:<concept>', and '=<value>' if there is a value concept other than 0."""
    name = F.concat(F.lit(f"{kind}:"), code_text(F.col(concept)))
    if value is None:
        return name
    return F.concat(name, F.when(value != 0, F.concat(F.lit("="), code_text(value))).otherwise(F.lit("")))


def coded_events(conditions: DataFrame, measurement: DataFrame, observation: DataFrame, procedures: DataFrame) -> DataFrame:
    """(person_id, time, code) of all events; copies of a row count once."""
    value = F.col("value_as_concept_id")
    sources = [
        (conditions, "condition_occurrence_id", "condition_start_datetime", _code("condition", "condition_concept_id")),
        (measurement, "measurement_id", "measurement_datetime", _code("measurement", "measurement_concept_id", value)),
        (observation, "observation_id", "observation_datetime", _code("observation", "observation_concept_id", value)),
        (procedures, "procedure_occurrence_id", "procedure_datetime", _code("procedure", "procedure_concept_id")),
    ]
    out = None
    for rows, id_, time, code in sources:
        part = rows.select("person_id", F.col(time).alias("time"), code.alias("code"), id_).dropDuplicates([id_]).drop(id_)
        out = part if out is None else out.unionByName(part)
    return out


def event_sequences(cohort: DataFrame, events: DataFrame) -> DataFrame:
    """(encounter, codes, days): the codes of a stay's events by time, equal times by code, and their days of the stay."""
    stays = cohort.groupBy("encounter").agg(
        F.min("person_id").alias("person_id"), F.min("hospital_admission_time").alias("admission"),
        F.min("hospital_discharge_time").alias("discharge"),
    )
    day = floor_days_between(F.col("admission"), F.col("time")).cast("int")
    lists = events_during(stays, events).groupBy("encounter").agg(
        F.sort_array(F.collect_list(F.struct("time", "code", day.alias("day")))).alias("events")
    )
    return stays.select("encounter").join(lists, "encounter", "left").select(
        "encounter",
        F.coalesce("events.code", F.array().cast("array<string>")).alias("codes"),
        F.coalesce("events.day", F.array().cast("array<int>")).alias("days"),
    )


def vocabulary(sequences: DataFrame) -> DataFrame:
    """(code, events): how often each code occurs."""
    return sequences.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count("*").alias("events"))
