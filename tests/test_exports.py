"""Released, exported and described tables; hand-made rows for staging, drift and matching.

All patients, stays, readings and keys below are made up for the tests.
"""

from __future__ import annotations

import datetime
from datetime import timedelta

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from cohortlab.operators import creatinine as Cr
from cohortlab.operators.deidentify import replaced_id, shifted_days
from cohortlab.plans import jobs as J
from cohortlab.plans import queries as Q
from cohortlab.plans.study import Study

T0 = datetime.datetime(2021, 3, 1, 8, 0)
HOUR = timedelta(hours=1)


def test_replaced_ids_are_different_and_depend_on_the_key(spark):
    ids = [0, 1, 2, -1, 2**31, 2**32, 2**63 - 1, -(2**63), *range(1000, 3000), None]
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    rows = df.select("id", *[replaced_id(k, kind, F.col("id")).alias(k + kind) for k, kind in (("a", "x"), ("a", "y"), ("b", "x"))]).collect()
    for name in ("ax", "ay", "bx"):
        assert len({r[name] for r in rows}) == len(ids)
    real = [r for r in rows if r.id is not None]
    assert not any(r.ax in (r.id, r.ay, r.bx) for r in real) and rows[-1].ax is None
    days = {r[0] for r in df.select(shifted_days("a", F.col("id"))).collect() if r[0] is not None}
    assert min(days) == 1 and max(days) == 365


def test_released_tables_join_as_before(spark, tmp_path):
    d = data_dir("odd")
    study = Study(spark, d)
    first = J.deidentified_cohort_release(spark, d, str(tmp_path / "a"), key="made-up key")
    again = J.deidentified_cohort_release(spark, d, key="made-up key")
    other = J.deidentified_cohort_release(spark, d)
    assert first.exceptAll(again).isEmpty() and first.join(other, "stay").isEmpty()
    assert first.count() == study.cohort.count()
    read = {n: spark.read.parquet(str(tmp_path / "a" / n)) for n in ("measurements", "observations", "conditions", "procedures", "demographics")}
    assert not any({"person_id", "value_as_string", "location_id", "visit_occurrence_id"} & set(t.columns) for t in read.values())
    assert read["demographics"].join(first, "patient", "left_anti").isEmpty()

    def stay_hours(rows, extract, keys, time):
        joined = extract.join(rows.select(*keys, "hospital_admission_time").distinct(), keys)
        gap = F.timestamp_diff("SECOND", F.col("hospital_admission_time"), F.col(time))
        return sorted((r[0], r[1] or 0) for r in joined.select("value_as_number", gap).fillna(-1.0).collect())

    time = "measurement_datetime"
    assert stay_hours(first, read["measurements"], ["patient", "visit"], time) == stay_hours(
        study.cohort, study.extract_measurements, ["person_id", "visit_occurrence_id"], time
    )
    shift = F.timestamp_diff("SECOND", F.to_timestamp_ntz(F.to_date(time)), F.col(time))
    clocks = [sorted(r[0] or 0 for r in t.select(shift).collect()) for t in (read["measurements"], study.extract_measurements)]
    assert clocks[0] == clocks[1]


def test_exported_table_holds_every_feature(spark, tmp_path):
    d, out = data_dir("sf0.001"), str(tmp_path)
    columns = {r.feature: r for r in J.feature_table_export(spark, d, out).collect()}
    matrix = Study(spark, d, J._settings(None), out, resume=True).feature_matrix
    want = matrix.groupBy("feature").agg(F.count("value").alias("n"), F.min("value").alias("a"), F.max("value").alias("b")).collect()
    assert {f: (r.present, r.smallest, r.largest) for f, r in columns.items()} == {r.feature: (r.n, r.a, r.b) for r in want}
    table = spark.read.parquet(f"{out}/feature_table")
    assert {r.column_name for r in columns.values()} | {"encounter", "person_id"} == set(table.columns)
    assert len({c.lower() for c in table.columns}) == len(table.columns)
    assert table.count() == table.select("encounter").distinct().count() == matrix.select("encounter").distinct().count()


def test_catalog_tells_sources_apart(spark):
    rows = {(r.feature, r.source): r for r in Q.feature_catalog_values(spark, data_dir("sf0.01")).collect()}
    names = [f for f, _ in rows]
    assert all(r.shared == (names.count(f) == 2) for (f, _), r in rows.items()) and any(r.shared for r in rows.values())
    for (feature, source), r in rows.items():
        codes = [None if c is None else str(c) for c in (r.concept_id, r.value_concept_id)]
        assert feature == "_".join([r.statistic, *[c for c in codes if c]]) and r.encounters > 0
        assert r.block == ("categorical" if source == "observation" and r.value_concept_id else "continuous")


def test_creatinine_stages_look_back_seven_days(spark):
    rows = [  # hours since T0, value
        (0, 100.0), (24, 126.5), (24 * 6, 150.0), (24 * 7, 200.0), (24 * 7 + 1, 200.0), (24 * 20, 353.6), (24 * 21, 380.2), (24 * 30, 60.0), (24 * 31, 180.0),
    ]
    readings = spark.createDataFrame([(1, T0 + h * HOUR, v) for h, v in rows], "person_id long, time timestamp_ntz, value double")
    got = {int((r.time - T0) / HOUR): r.stage for r in Cr.staged_readings(readings).collect()}
    assert got == {0: 0, 24: 1, 144: 1, 168: 2, 169: 1, 480: 0, 504: 3, 720: 0, 744: 3}
