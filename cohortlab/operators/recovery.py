"""Visit ids that the unit-stay export lost, recovered from the warehouse tables.

Events of a visit that no stay has, but which took place during a stay that has no
visit, point to a match.  It is made only if it is the only one for both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.intervals import events_during, stay_intervals


def visit_candidates(unit_stays: DataFrame, events: DataFrame) -> DataFrame:
    """(encounter, visit_occurrence_id): visits unknown to `unit_stays` with an event during a stay without visit.

    `events` has person_id, visit_occurrence_id and time.
    """
    known = unit_stays.where(F.col("visit_occurrence_id").isNotNull())
    stays = stay_intervals(unit_stays.join(known.select("encounter"), "encounter", "left_anti"))
    unplaced = (
        events.where(F.col("visit_occurrence_id").isNotNull())
        .join(stays, "person_id", "left_semi")
        .join(known, "visit_occurrence_id", "left_anti")
        .select("person_id", "visit_occurrence_id", "time")
        .distinct()
    )
    return events_during(stays, unplaced).select("encounter", "visit_occurrence_id").distinct()


def recovered_visits(unit_stays: DataFrame, candidates: DataFrame) -> DataFrame:
    """(encounter, candidates, visit_occurrence_id) for each encounter without visit: the visit if
    it is the encounter's only candidate and a candidate of no other encounter, else null."""
    lost = unit_stays.groupBy("encounter").agg(F.count("visit_occurrence_id").alias("visits")).where("visits = 0")
    claims = candidates.withColumn("claims", F.count("*").over(Window.partitionBy("visit_occurrence_id")))
    per_encounter = claims.groupBy("encounter").agg(
        F.count("*").alias("candidates"), F.min("visit_occurrence_id").alias("visit"), F.max("claims").alias("claims")
    )
    sure = (F.col("candidates") == 1) & (F.col("claims") == 1)
    return lost.join(per_encounter, "encounter", "left").select(
        "encounter", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(sure, F.col("visit")).alias("visit_occurrence_id"),
    )


def with_recovered_visits(unit_stays: DataFrame, recovered: DataFrame) -> DataFrame:
    """`unit_stays` with the recovered ids filled in; all other values stay as they are."""
    found = recovered.where(F.col("visit_occurrence_id").isNotNull()).select("encounter", F.col("visit_occurrence_id").alias("found"))
    filled = unit_stays.join(found, "encounter", "left").withColumn("visit_occurrence_id", F.coalesce("visit_occurrence_id", "found"))
    return filled.select(*unit_stays.columns)
