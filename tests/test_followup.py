"""Follow-up, daily series, cohort changes, table checks and recovered visits on hand-made rows.

All patients, stays and readings below are made up for the tests.
"""

from __future__ import annotations

import datetime
import random
from datetime import timedelta

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from cohortlab.operators import metrics as Me
from cohortlab.operators.followup import free_share_curve
from cohortlab.operators.refresh import apply_changes, encounter_labels
from cohortlab.plans import jobs as J
from cohortlab.plans import queries as Q

T0 = datetime.datetime(2020, 1, 1, 8, 0)
DAY = timedelta(days=1)


def unit(person, enc, visit, adm, dis, unit_name="Medical ICU", kdigo=1, flag=1):
    return (person, enc, visit, adm, dis, unit_name, kdigo, flag)


def test_free_share_is_the_product_over_days(spark):
    stays = [(1, 3, True), (1, 3, False), (1, 5, True), (1, 9, False), (2, 0, True), (2, 0, True)]
    rows = free_share_curve(spark.createDataFrame(stays, "stage int, day long, readmitted boolean")).collect()
    got = {(r.stage, r.day): (r.at_risk, r.events, r.censored, round(r.free_share, 9)) for r in rows}
    assert got == {(1, 3): (4, 1, 1, 0.75), (1, 5): (2, 1, 0, 0.375), (1, 9): (1, 0, 1, 0.375), (2, 0): (2, 2, 0, 0.0)}


def test_follow_up_ends_with_death_or_the_data(spark, tmp_tables):
    aki = [(i, i, 7100001, T0, None, None, "N17.9") for i in (1, 2, 3)]
    d = tmp_tables({
        "unit_stays": [
            unit(1, 10, 100, T0, T0 + DAY, kdigo=None), unit(1, 11, 101, T0 - 2 * DAY, T0 - DAY),  # next one is earlier: day 0
            unit(2, 20, 200, T0, T0 + DAY), unit(2, 20, 200, T0, T0 + DAY, kdigo=3),
            unit(3, 30, 300, T0, T0 + DAY),
            unit(9, 90, 900, T0 + 40 * DAY, None),  # the latest admission ends the data
        ],
        "condition_occurrence": aki,
        "death": [(2, T0 + 7.5 * DAY), (2, None), (3, T0 + 99 * DAY)],
    })
    got = {(r.stage, r.day): (r.events, r.censored) for r in Q.readmission_free_curve(spark, d).collect()}
    assert got == {(-1, 0): (1, 0), (1, 7): (0, 1), (1, 40): (0, 1)}


def test_day_series_carries_means_to_discharge(spark, tmp_tables):
    hour = timedelta(hours=1)
    def reading(i, t, v):
        return (i, 1, 501, t, v, None, None, 100)

    d = tmp_tables({
        "unit_stays": [unit(1, 10, 100, T0, T0 + 5 * DAY)],
        "condition_occurrence": [(1, 1, 7100001, T0, None, 100, "N17.9")],
        "measurement": [
            reading(1, T0 + DAY, 2.0), reading(1, T0 + DAY, 2.0),  # a copy
            reading(2, T0 + 2 * DAY - hour, 4.0), reading(3, T0 + 4 * DAY, 7.0),
            reading(4, T0 - hour, 50.0), reading(5, T0 + 5 * DAY + hour, 50.0), reading(6, None, 50.0),
            reading(7, T0, float("nan")), reading(8, T0, None),
        ],
    })
    got = [(r.day, r.mean_value, r.n_values) for r in Q.measurement_day_series(spark, d).orderBy("day").collect()]
    assert got == [(1, 3.0, 2), (2, 3.0, 0), (3, 3.0, 0), (4, 7.0, 1), (5, 7.0, 0)]


def test_changes_turn_the_old_cohort_into_the_new_one(spark, tmp_path):
    d, out = data_dir("sf0.001"), str(tmp_path)
    changes = J.cohort_refresh(spark, d, out)
    labels = {c: encounter_labels(spark.read.parquet(f"{out}/{c}")) for c in ("cohort", "before/cohort")}
    after = apply_changes(labels["before/cohort"], changes)
    assert changes.count() > 0 and after.exceptAll(labels["cohort"]).isEmpty() and labels["cohort"].exceptAll(after).isEmpty()
    assert J.cohort_refresh(spark, d, known_until=datetime.datetime(2100, 1, 1)).isEmpty()


def test_defective_events_are_counted_and_set_aside(spark, tmp_tables, tmp_path):
    late = T0 + 3 * DAY
    d = tmp_tables({
        "unit_stays": [
            unit(1, 10, 100, T0, T0 + DAY), unit(1, 11, 100, late, late + DAY), unit(1, 12, 100, T0 + 9 * DAY, T0 + 8 * DAY),
            unit(1, 13, 130, T0, None),
        ],
        "person": [(1, 8507, 1950, 0, 0, None)],
        "procedure_occurrence": [
            (1, 1, 5, T0, 100), (2, 1, 5, late + DAY, 100),  # exactly at an end: inside
            (3, 1, 5, T0 + 2 * DAY, 100), (3, 1, 5, T0 + 2 * DAY, 100),  # between two stays, twice
            (4, 1, 5, T0 - DAY, 100), (5, 1, 5, T0 + 8.5 * DAY, 100),
            (6, 1, 5, T0, 130), (7, 2, 5, None, 999), (8, 1, 5, None, None),
        ],
    })
    got = {r.problem: (r.rows, r.persons) for r in J.warehouse_tables_validation(spark, d, str(tmp_path / "out")).collect()}
    assert got == {
        "repeated_row": (1, 1), "unknown_person": (1, 1), "unknown_visit": (1, 1), "missing_time": (2, 2), "outside_stay": (4, 1),
    }
    aside = spark.read.parquet(str(tmp_path / "out/quarantine_procedure_occurrence"))
    rows = sorted((r.procedure_occurrence_id, r.problem) for r in aside.collect())
    assert rows == sorted([
        (3, "repeated_row"), (3, "outside_stay"), (3, "outside_stay"), (4, "outside_stay"), (5, "outside_stay"),
        (7, "unknown_person"), (7, "unknown_visit"), (7, "missing_time"), (8, "missing_time"),
    ])


def test_a_visit_claimed_twice_goes_to_nobody(spark, tmp_tables, tmp_path):
    inside = T0 + DAY
    d = tmp_tables({
        "unit_stays": [
            unit(1, 10, None, T0, T0 + 2 * DAY), unit(1, 11, None, T0, T0 + 2 * DAY),  # both hold visit 500
            unit(2, 20, None, T0, T0 + 2 * DAY), unit(3, 30, None, T0, T0 + 2 * DAY), unit(4, 40, None, T0, T0 + 2 * DAY),
            unit(5, 50, None, T0, None), unit(6, 60, None, T0, T0 + 2 * DAY), unit(6, 60, 600, T0, T0 + 2 * DAY),
        ],
        "procedure_occurrence": [
            (1, 1, 5, inside, 500), (2, 2, 5, T0, 510), (3, 2, 5, inside, 510), (4, 3, 5, inside, 520), (5, 3, 5, inside, 521),
            (6, 4, 5, inside, 600), (7, 4, 5, T0 - DAY, 530), (8, 5, 5, inside, 540),
        ],
        "observation": [(1, 2, 7, T0 + 2 * DAY, 1.0, None, None, None, 510)],
    })
    found = {r.encounter: (r.candidates, r.visit_occurrence_id) for r in J.recovered_visit_ids(spark, d, str(tmp_path / "out")).collect()}
    assert found == {10: (1, None), 11: (1, None), 20: (1, 510), 30: (2, None), 40: (0, None), 50: (0, None)}
    filled = spark.read.parquet(str(tmp_path / "out/unit_stays.parquet"))
    assert filled.count() == 8
    assert {r.encounter: r.v for r in filled.groupBy("encounter").agg(F.max("visit_occurrence_id").alias("v")).collect()} == {
        10: None, 11: None, 20: 510, 30: None, 40: None, 50: None, 60: 600,
    }


@pytest.mark.parametrize("n", [1, 9, 10, 203])
def test_risk_groups_are_exact_cuts_of_the_order(spark, n):
    rnd = random.Random(n)
    rows = [("m", e * 70_000, rnd.randrange(2), rnd.choice([0.25, rnd.random()])) for e in range(n)]
    scores = spark.createDataFrame(rows, "model string, encounter long, label int, score double")
    got = {r.risk_group: (r.n, round(r.mean_score, 9), round(r.observed_rate, 9)) for r in Me.calibration(scores).collect()}
    ordered, want = sorted(rows, key=lambda r: (r[3], r[1])), {}
    for group in range(1, 11):
        size = n // 10 + (group <= n % 10)
        part, ordered = ordered[:size], ordered[size:]
        if part:
            want[group] = (size, round(sum(r[3] for r in part) / size, 9), round(sum(r[2] for r in part) / size, 9))
    assert got == want
