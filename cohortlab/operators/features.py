"""Per-encounter feature blocks from the cohort extracts, in long form.

Every event row is attached to an encounter through its visit.  The cohort
holds one row per care-unit stay, and an event of a visit counts once per
unit row of its encounter (a stay with three unit rows counts each event
three times).  Instead of replicating event rows, each step first reduces the
events per (visit, concept[, value]) and then scales the result by the
visit's unit-row count k:

* counts: n = k * rows;
* mean, min, max, first, last: unchanged by replication;
* sample deviation: k * M2 / (k * rows - 1), M2 the sum of squared deviations.

So the large event tables are aggregated (with map-side partial aggregation)
before any join, and the join sees one row per (visit, concept).

First/last are `min_by`/`max_by` over an explicit order key
(time ascending, NULL times after all timed rows, ties by row id), which are
partial aggregates too: no window, no sort of a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import feature_name, has_number, hours_between
from cohortlab.operators.scan import By, carry_last, running_sum

CELL = ["encounter", "feature", "value"]


def visit_weights(cohort: DataFrame) -> DataFrame:
    """(visit_occurrence_id, encounter, k): unit rows of the cohort per visit and encounter."""
    return (
        cohort.where(F.col("visit_occurrence_id").isNotNull())
        .groupBy("visit_occurrence_id", "encounter")
        .agg(F.count(F.lit(1)).alias("k"))
    )


def _time_order(ts: str, row_id: str) -> Column:
    """Order key: time ascending, NULL times after every timed row, ties by row id."""
    return F.struct(F.col(ts).isNull().alias("null_time"), F.col(ts).alias("t"), F.col(row_id).alias("id"))


# --- measurements ----------------------------------------------------------------------------


def categorical_measurement_counts(measurements: DataFrame, cohort: DataFrame) -> DataFrame:
    """(encounter, concept, value concept, n) over categorical rows, counted once per unit row."""
    cat = measurements.where(
        F.col("value_as_number").isNull()
        & F.col("value_as_concept_id").isNotNull()
        & (F.col("value_as_concept_id") != 0)
    )
    per_visit = cat.groupBy("visit_occurrence_id", "measurement_concept_id", "value_as_concept_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return (
        per_visit.join(visit_weights(cohort), "visit_occurrence_id")
        .groupBy("encounter", "measurement_concept_id", "value_as_concept_id")
        .agg(F.sum(F.col("rows") * F.col("k")).alias("n"))
    )


def last_categorical_measurement(measurements: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per (encounter, concept): the latest candidate row, when its value concept is not NULL.

    Candidates have no number and a value concept that is NULL or not 0.
    """
    cand = measurements.where(
        F.col("value_as_number").isNull()
        & (F.col("value_as_concept_id").isNull() | (F.col("value_as_concept_id") != 0))
    )
    latest = cand.groupBy("visit_occurrence_id", "measurement_concept_id").agg(
        F.max_by(
            F.struct("measurement_id", "value_as_concept_id"), _time_order("measurement_datetime", "measurement_id")
        ).alias("_last")
    )
    joined = latest.join(visit_weights(cohort), "visit_occurrence_id")
    return joined.where(F.col("_last.value_as_concept_id").isNotNull()).select(
        "encounter", "measurement_concept_id", "_last.measurement_id", "_last.value_as_concept_id"
    ).dropDuplicates(["encounter", "measurement_concept_id"])


def categorical_measurement_features(measurements: DataFrame, cohort: DataFrame) -> DataFrame:
    """Non-zero 'count_<c>_<v>' and 'last_<c>_<v>' cells of encounters with a latest categorical value."""
    last = last_categorical_measurement(measurements, cohort)
    counts = categorical_measurement_counts(measurements, cohort).join(
        last.select("encounter").distinct(), "encounter", "left_semi"
    )
    c = counts.select(
        "encounter",
        feature_name("count_", F.col("measurement_concept_id"), F.col("value_as_concept_id")).alias("feature"),
        F.col("n").cast("double").alias("value"),
        F.lit("count").alias("statistic"), F.col("measurement_concept_id").alias("concept_id"),
        F.col("value_as_concept_id").alias("value_concept_id"),
    )
    lv = last.select(
        "encounter",
        feature_name("last_", F.col("measurement_concept_id"), F.col("value_as_concept_id")).alias("feature"),
        F.lit(1.0).alias("value"),
        F.lit("last").alias("statistic"), F.col("measurement_concept_id").alias("concept_id"),
        F.col("value_as_concept_id").alias("value_concept_id"),
    )
    return c.unionByName(lv).withColumn("source", F.lit("measurement"))


def continuous_measurement_stats(measurements: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per (encounter, concept) over numeric rows: first, last, mean, sample deviation, min, max, rows."""
    num = measurements.where(has_number(F.col("value_as_number")))
    order = _time_order("measurement_datetime", "measurement_id")
    per_visit = num.groupBy("visit_occurrence_id", "measurement_concept_id").agg(
        F.min_by("value_as_number", order).alias("first_value"),
        F.max_by("value_as_number", order).alias("last_value"),
        F.avg("value_as_number").alias("mean_value"),
        F.var_pop("value_as_number").alias("_var_pop"),
        F.min("value_as_number").alias("min_value"),
        F.max("value_as_number").alias("max_value"),
        F.count(F.lit(1)).alias("_rows"),
    )
    j = per_visit.join(visit_weights(cohort), "visit_occurrence_id")
    n = F.col("_rows") * F.col("k")
    m2 = F.col("_var_pop") * F.col("_rows") * F.col("k")
    std = F.when(n > 1, F.sqrt(m2 / (n - F.lit(1)).cast("double")))
    return j.select(
        "encounter", "measurement_concept_id", "first_value", "last_value", "mean_value",
        std.alias("std_value"), "min_value", "max_value", n.cast("bigint").alias("n_rows"),
    )


def continuous_measurement_cells(stats: DataFrame) -> DataFrame:
    """The seven statistics as cells 'first_<c>' ... 'count_<c>'; a NULL deviation is no cell."""
    pairs = [
        ("first", "first_value"), ("last", "last_value"), ("mean", "mean_value"), ("std", "std_value"),
        ("min", "min_value"), ("max", "max_value"), ("count", "n_rows"),
    ]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(c).cast("double").alias("value")) for s, c in pairs])
    )
    long = stats.select("encounter", "measurement_concept_id", stacked.alias("_s"))
    return long.where(F.col("_s.value").isNotNull()).select(
        "encounter",
        F.concat(F.col("_s.statistic"), F.lit("_"), F.col("measurement_concept_id").cast("string")).alias("feature"),
        F.col("_s.value").alias("value"),
        F.col("_s.statistic").alias("statistic"),
        F.col("measurement_concept_id").alias("concept_id"),
        F.lit(None).cast("bigint").alias("value_concept_id"),
        F.lit("measurement").alias("source"),
    )


# --- observations ----------------------------------------------------------------------------


def cohort_encounters(cohort: DataFrame) -> DataFrame:
    """(encounter, person_id, hospital_discharge_time) per cohort encounter and person it is listed under."""
    return cohort.groupBy("encounter", "person_id").agg(
        F.max("hospital_discharge_time").alias("hospital_discharge_time")
    )


def last_observation_before_discharge(observations: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per (cohort encounter, observation concept): the person's latest observation at or
    before discharge, from any earlier time (ties: greatest observation_id).

    An as-of join written as one ordered scan per (person, concept): probes are
    the person's encounters (one per concept the person has), events are the
    observations; at equal time an observation comes before the probe, so an
    observation timed exactly at discharge counts.
    """
    enc = cohort_encounters(cohort).where(F.col("hospital_discharge_time").isNotNull())
    obs = observations.select(
        "person_id", "observation_concept_id", "observation_datetime", "observation_id",
        "value_as_number", "value_as_string", "value_as_concept_id",
    )
    concepts_of_person = obs.select("person_id", "observation_concept_id").distinct()
    probes = enc.join(concepts_of_person, "person_id").select(
        "person_id", "observation_concept_id",
        F.col("hospital_discharge_time").alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast("bigint").alias("_id"), "encounter",
    )
    payload = F.struct(
        "observation_id", "observation_datetime", "value_as_number", "value_as_string", "value_as_concept_id"
    )
    events = obs.where(F.col("observation_datetime").isNotNull()).select(
        "person_id", "observation_concept_id",
        F.col("observation_datetime").alias("_t"), F.lit(0).alias("_kind"),
        F.col("observation_id").alias("_id"), F.lit(None).cast("bigint").alias("encounter"),
        payload.alias("_obs"),
    )
    u = probes.withColumn("_obs", F.lit(None).cast(events.schema["_obs"].dataType)).unionByName(events)
    scanned = carry_last(
        u, ["person_id", "observation_concept_id"], [By("_t"), By("_kind"), By("_id")], F.col("_obs"), "_latest",
        period=F.date_trunc("quarter", "_t"),
    )
    found = scanned.where((F.col("_kind") == 1) & F.col("_latest").isNotNull())
    # an encounter listed under two persons has one probe per person: keep the latest answer
    latest = found.groupBy("encounter", "observation_concept_id").agg(
        F.max_by("_latest", F.struct("_latest.observation_datetime", "_latest.observation_id")).alias("_latest")
    )
    return latest.select(
        "encounter", "observation_concept_id",
        F.col("_latest.observation_id").alias("observation_id"),
        F.col("_latest.observation_datetime").alias("observation_datetime"),
        F.col("_latest.value_as_number").alias("value_as_number"),
        F.col("_latest.value_as_string").alias("value_as_string"),
        F.col("_latest.value_as_concept_id").alias("value_as_concept_id"),
    )


def observation_features(last_obs: DataFrame) -> DataFrame:
    """'last_<c>' = the number, else 'last_<c>_<v>' = 1 for a value concept other than 0.

    Carries `block`: numbers are continuous features, indicators categorical.
    """
    num = has_number(F.col("value_as_number"))
    ind = F.col("value_as_concept_id").isNotNull() & (F.col("value_as_concept_id") != 0)
    c = F.col("observation_concept_id")
    out = last_obs.where(num | ind).select(
        "encounter",
        F.when(num, feature_name("last_", c)).otherwise(feature_name("last_", c, F.col("value_as_concept_id"))).alias("feature"),
        F.when(num, F.col("value_as_number")).otherwise(F.lit(1.0)).alias("value"),
        F.lit("last").alias("statistic"),
        c.alias("concept_id"),
        F.when(num, F.lit(None).cast("bigint")).otherwise(F.col("value_as_concept_id")).alias("value_concept_id"),
        F.lit("observation").alias("source"),
        F.when(num, F.lit("continuous")).otherwise(F.lit("categorical")).alias("block"),
    )
    return out


# --- procedures, conditions ------------------------------------------------------------------


def event_counts(events: DataFrame, cohort: DataFrame, concept: str) -> DataFrame:
    """(encounter, concept, n): event rows of the encounter's visit, once per unit row."""
    per_visit = events.where(F.col("visit_occurrence_id").isNotNull()).groupBy("visit_occurrence_id", concept).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return (
        per_visit.join(visit_weights(cohort), "visit_occurrence_id")
        .groupBy("encounter", concept)
        .agg(F.sum(F.col("rows") * F.col("k")).alias("n"))
    )


def count_cells(counts: DataFrame, concept: str, prefix: str, source: str) -> DataFrame:
    return counts.select(
        "encounter", feature_name(prefix, F.col(concept)).alias("feature"), F.col("n").cast("double").alias("value"),
        F.lit(prefix.rstrip("_")).alias("statistic"), F.col(concept).alias("concept_id"),
        F.lit(None).cast("bigint").alias("value_concept_id"), F.lit(source).alias("source"),
    )


# --- demographics and encounter information ---------------------------------------------------


def demographic_features(demographics: DataFrame, as_of_year: int) -> DataFrame:
    """(person_id, feature, value, statistic, concept_id): age and race/eth/gender indicators."""
    parts = F.array(
        F.struct(F.lit("age").alias("feature"), (F.lit(as_of_year) - F.col("year_of_birth")).cast("double").alias("value"),
                 F.lit("age").alias("statistic"), F.lit(None).cast("bigint").alias("concept_id")),
        F.struct(feature_name("race_", F.col("race_concept_id")).alias("feature"), F.lit(1.0).alias("value"),
                 F.lit("race").alias("statistic"), F.col("race_concept_id").alias("concept_id")),
        F.struct(feature_name("eth_", F.col("ethnicity_concept_id")).alias("feature"), F.lit(1.0).alias("value"),
                 F.lit("eth").alias("statistic"), F.col("ethnicity_concept_id").alias("concept_id")),
        F.struct(feature_name("gender_", F.col("gender_concept_id")).alias("feature"), F.lit(1.0).alias("value"),
                 F.lit("gender").alias("statistic"), F.col("gender_concept_id").alias("concept_id")),
    )
    return demographics.select("person_id", F.explode(parts).alias("_d")).where(
        F.col("_d.feature").isNotNull()
    ).select("person_id", "_d.*")


def encounter_info(cohort: DataFrame, planned_visits: DataFrame) -> DataFrame:
    """Per cohort encounter: stay length (h), unit rows, earlier cohort encounters of the
    person, admission flag, kidney stage, one care unit, and the label with planned
    visits masked to 0."""
    enc = cohort.groupBy("encounter").agg(
        F.min("person_id").alias("person_id"),
        F.max("visit_occurrence_id").alias("visit_occurrence_id"),
        F.max("hospital_admission_time").alias("_adm"),
        F.max("hospital_discharge_time").alias("_dis"),
        F.count(F.lit(1)).alias("num_units"),
        F.max("careunit").alias("careunit"),
        F.max("hospital_admission").alias("hospital_admission"),
        F.max("kdigo").alias("kdigo"),
        F.max("readmission").alias("readmission"),
    )
    pairs = cohort.select("person_id", "encounter").distinct()
    previous = running_sum(pairs, ["person_id"], [By("encounter")], {"num_previous_encounters": F.lit(1)}, inclusive=False)
    enc = enc.join(previous, ["person_id", "encounter"], "left")
    planned = (
        planned_visits.where(F.col("visit_occurrence_id").isNotNull())
        .select("visit_occurrence_id", F.lit(True).alias("_planned"))
        .distinct()
    )
    j = enc.join(planned, "visit_occurrence_id", "left")
    return j.select(
        "encounter", "person_id",
        hours_between(F.col("_adm"), F.col("_dis")).alias("length_of_stay"),
        F.col("num_units").cast("bigint").alias("num_units"),
        F.col("num_previous_encounters").cast("bigint").alias("num_previous_encounters"),
        "careunit",
        F.col("hospital_admission").cast("int").alias("hospital_admission"),
        F.col("kdigo").cast("int").alias("kdigo"),
        F.when(F.col("_planned").isNotNull(), F.lit(0)).otherwise(F.col("readmission")).cast("int").alias("readmission"),
    )
