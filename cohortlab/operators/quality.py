"""Defective rows of the clinical event tables, found before features are built from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.scan import latest_at_or_before


@dataclass(frozen=True)
class EventTable:
    name: str
    id: str
    time: str


EVENT_TABLES = (
    EventTable("condition_occurrence", "condition_occurrence_id", "condition_start_datetime"),
    EventTable("measurement", "measurement_id", "measurement_datetime"),
    EventTable("observation", "observation_id", "observation_datetime"),
    EventTable("procedure_occurrence", "procedure_occurrence_id", "procedure_datetime"),
)


def outside_stays(events: DataFrame, unit_stays: DataFrame) -> DataFrame:
    """Rows of `events` (visit_occurrence_id, time, ...) whose visit has stays, but none around the time.

    The stays admitted up to an event's time contain it if the latest discharge among them isn't
    earlier, so one ordered scan answers for all stays of a visit.  Stays without discharge don't count.
    """
    closed = unit_stays.where(F.col("visit_occurrence_id").isNotNull() & F.col("hospital_discharge_time").isNotNull())
    stays = closed.groupBy("visit_occurrence_id", "hospital_admission_time").agg(F.max("hospital_discharge_time").alias("discharge"))
    so_far = Window.partitionBy("visit_occurrence_id").orderBy("hospital_admission_time")
    stays = stays.withColumn("discharge", F.max("discharge").over(so_far))
    timed = events.where(F.col("time").isNotNull()).join(stays.select("visit_occurrence_id").distinct(), "visit_occurrence_id", "left_semi")
    found = latest_at_or_before(
        timed, stays, "visit_occurrence_id", "time", "hospital_admission_time", "discharge", "latest_discharge"
    )
    return found.where(F.coalesce(F.col("latest_discharge") < F.col("time"), F.lit(True))).drop("latest_discharge")


def event_problems(events: DataFrame, table: EventTable, person: DataFrame, unit_stays: DataFrame) -> DataFrame:
    """(id, person_id, problem, rows): how many rows with this id show the problem.

    Problems: repeated_row (copies beyond the first), unknown_person, unknown_visit,
    missing_time, outside_stay.  Only the key columns are read.
    """
    rows = events.groupBy(F.col(table.id).alias("id"), "person_id", "visit_occurrence_id", F.col(table.time).alias("time")).agg(
        F.count("*").alias("rows")
    )
    with_visit = rows.where(F.col("visit_occurrence_id").isNotNull())
    found = {
        "repeated_row": rows.where(F.col("rows") > 1).withColumn("rows", F.col("rows") - 1),
        "unknown_person": rows.join(person, "person_id", "left_anti"),
        "unknown_visit": with_visit.join(unit_stays, "visit_occurrence_id", "left_anti"),
        "missing_time": rows.where(F.col("time").isNull()),
        "outside_stay": outside_stays(with_visit, unit_stays),
    }
    out = None
    for problem, bad in found.items():
        part = bad.select("id", "person_id", F.lit(problem).alias("problem"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def defective_events(events: DataFrame, table: EventTable, problems: DataFrame) -> DataFrame:
    """The rows of `events` that show a problem, once for each, with the column `problem`."""
    bad = events.join(problems.select(F.col("id").alias(table.id)), table.id, "left_semi").dropDuplicates([table.id])
    found = problems.select(F.col("id").alias(table.id), "problem", F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("copy"))
    return bad.join(found, table.id).select(*events.columns, "problem")


def problem_counts(problems: DataFrame) -> DataFrame:
    """(table_name, problem, rows, persons) of the problems of all tables."""
    return problems.groupBy("table_name", "problem").agg(
        F.sum("rows").cast("long").alias("rows"), F.count_distinct("person_id").alias("persons")
    )
