"""Kidney injury found from rises in creatinine, whatever was recorded or diagnosed.

A reading is compared with the person's lowest readings of the past 7 days and
48 hours.  Readings are dealt into weeks, each together with the week before it, so
that every look back stays within one part and a person with very many readings is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.operators.intervals import events_during, stay_intervals

#: Concept of creatinine in serum, in µmol/L.
CREATININE = 8100001

_HOUR = 3_600_000_000
_WEEK = 7 * 24 * _HOUR
#: By how much a threshold may be missed and still count as reached.
_SLACK = 0.000001


def creatinine_readings(measurement: DataFrame, concept: int = CREATININE) -> DataFrame:
    """Distinct (person_id, time, value) of the usable readings."""
    value = F.col("value_as_number")
    usable = (value > 0) & (value < float("inf")) & F.col("measurement_datetime").isNotNull()
    rows = measurement.where((F.col("measurement_concept_id") == concept) & usable)
    return rows.select("person_id", F.col("measurement_datetime").alias("time"), value.alias("value")).distinct()


def staged_readings(readings: DataFrame) -> DataFrame:
    """(person_id, time, value, stage) with the kidney-injury stage of each reading, 0 for none."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("time"))
    week = F.floor(F.col("at") / _WEEK)
    # each reading stands in its own week and, for the readings there to look back on, in the next one
    dealt = readings.withColumn("at", micros).withColumn("later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("week", week + F.col("later"))
    past = Window.partitionBy("person_id", "week").orderBy("at")
    low = {d: F.min("value").over(past.rangeBetween(-d, 0)) for d in (_WEEK, 48 * _HOUR)}
    value, low7, low2 = F.col("value") + _SLACK, F.col("low7"), F.col("low2")
    risen = (
        F.when(value >= 3 * low7, 3).when(value >= 2 * low7, 2).when((value >= 1.5 * low7) | (value - low2 >= 26.5), 1).otherwise(0)
    )
    return (
        dealt.withColumns({"low7": low[_WEEK], "low2": low[48 * _HOUR]})
        .where("later = 0")
        .withColumn("risen", risen)
        .select("person_id", "time", "value", F.when((F.col("risen") > 0) & (value >= 353.6), 3).otherwise(F.col("risen")).alias("stage"))
    )


def injury_stages(readings: DataFrame, unit_stays: DataFrame, aki_encounters: DataFrame) -> DataFrame:
    """(encounter, stage, onset, recorded_stage, diagnosed) for each encounter with readings during the stay."""
    found = events_during(stay_intervals(unit_stays), staged_readings(readings)).groupBy("encounter").agg(
        F.max("stage").alias("stage"), F.min(F.when(F.col("stage") > 0, F.col("time"))).alias("onset")
    )
    recorded = unit_stays.groupBy("encounter").agg(F.max("kdigo").alias("recorded_stage"))
    diagnosed = aki_encounters.select("encounter", F.lit(True).alias("_aki")).distinct()
    return found.join(recorded, "encounter").join(diagnosed, "encounter", "left").select(
        "encounter", "stage", "onset", "recorded_stage", F.coalesce("_aki", F.lit(False)).alias("diagnosed")
    )
