"""One row of values per encounter, models fitted on demand, and sums and saved trees that stay off the driver."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Row, SparkSession

from cohortlab.operators import assemble as A
from cohortlab.operators import forest as Fo
from cohortlab.operators.forward import forward_select, summed_over_partitions
from cohortlab.plans import study as St


def test_a_feature_of_two_sources_has_one_value_per_encounter(spark):
    info = spark.createDataFrame(
        [(1, 10, "ICU", 1), (2, 20, None, 0), (3, 30, "ICU", 0)], "encounter long, person_id long, careunit string, readmission int"
    )
    people = spark.createDataFrame([(10, "age", 50.0), (20, "age", 60.0)], "person_id long, feature string, value double")
    cells = "encounter long, feature string, value double"
    measured = spark.createDataFrame([(1, "last_5", 4.0), (1, "last_5", 6.0), (3, "last_5", 1.0)], cells)
    counted = spark.createDataFrame([(2, "proc_7", 3.0), (2, "unknown", 1.0)], cells)
    state = [
        Row(feature="readmission", block="info", mean=0.5, std=None), Row(feature="last_5", block="continuous", mean=2.0, std=2.0),
        Row(feature="proc_7", block="categorical", mean=None, std=None), Row(feature="unit_ICU", block="unit", mean=None, std=None),
    ]
    rows = A.feature_rows(info, people, measured, counted, state)
    names = [f.feature for f in A.in_order(state)]
    got = sorted((r["encounter"], r["feature"], r["value"]) for r in A.long_form(rows, names).collect())
    assert got == [
        (1, "last_5", 1.0), (1, "proc_7", 0.0), (1, "readmission", 1.0), (1, "unit_ICU", 1.0),
        (2, "last_5", 0.0), (2, "proc_7", 3.0), (2, "readmission", 0.0), (2, "unit_ICU", 0.0),
    ]


def test_only_the_wanted_model_is_fitted(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(St.M, "fit_all", lambda estimators, *_: fitted.extend(estimators) or dict(estimators))
    study = St.Study(spark, "unused")
    study.train_data = spark.range(3)
    study.fitted("forest")
    study.fitted("forest", "logistic")
    assert fitted == ["forest", "logistic"]


def test_sum_over_many_partitions(spark):
    blobs = spark.createDataFrame([(np.array([i, 1.0]).tobytes(),) for i in range(50)], "blob binary").repartition(20)
    assert summed_over_partitions(blobs).tolist() == [1225.0, 50.0]


def test_saved_trees_are_no_part_of_a_task(spark, tmp_path, monkeypatch):
    tree = [pa.array([[1, 2]], pa.list_(t)) for t in (pa.int32(), pa.float32(), pa.int32(), pa.float64(), pa.float64())]
    trees = pa.Table.from_arrays([pa.array([0]), *tree], ["tree", "feature", "threshold", "left", "share", "importance"])
    with monkeypatch.context() as m:
        m.setattr(SparkSession, "createDataFrame", None)  # would send them with the task
        Fo.ForestModel(trees, 2).save(spark, str(tmp_path / "forest"))
    assert Fo.ForestModel.load(spark, str(tmp_path / "forest")).trees.equals(trees)


def test_forward_selection_finishes_in_few_passes_on_large_values(spark):
    rnd = random.Random(8)
    cells = []
    for e in range(300):
        xs = {f: rnd.gauss(0, 30) for f in "abcd"}
        y = float(rnd.random() < 1 / (1 + math.exp(-max(-30, min(30, xs["c"] + 0.2 * xs["a"])))))
        cells += [(e, f, v) for f, v in xs.items()] + [(e, "readmission", y)]
    m = spark.createDataFrame(cells, "encounter long, feature string, value double")
    assert [r["feature"] for r in forward_select(m, list("abcd"), max_passes=60).orderBy("step").collect()] == ["c", "a"]
