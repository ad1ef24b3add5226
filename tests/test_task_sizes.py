"""What a task or Spark's driver has to hold stays small, however large the tables are."""

from __future__ import annotations

import contextlib
import io
import pickle
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cohortlab.config import DEFAULT
from cohortlab.operators import assemble as A
from cohortlab.operators import concepts as K
from cohortlab.operators import forest as Fo
from cohortlab.operators import models as M
from cohortlab.operators import network as N
from cohortlab.operators import selection as S
from cohortlab.operators.univariate import univariate_logit_of_rows


def _plan(df) -> str:
    with contextlib.redirect_stdout(text := io.StringIO()):
        df.explain()
    return text.getvalue()


def test_measurement_profile_has_a_task_for_every_so_many_rows(spark):
    rows = [(v, c, None, 1.0 if c else None, 7 if v % 2 else 0) for v in range(50) for c in range(2)]
    measurement = spark.createDataFrame(
        rows, "visit_occurrence_id long, measurement_concept_id long, measurement_datetime timestamp, value_as_number double, value_as_concept_id long"
    )
    units = spark.createDataFrame([(v,) for v in [*range(40), 0]], "visit_occurrence_id long")
    profile = K.measurement_row_kinds(measurement, units, task_rows=10)
    assert {tuple(r) for r in profile.collect()} == {("numeric", 40, 40, 40), ("categorical", 20, 20, 20), ("no_value", 20, 20, 20)}
    assert "hashpartitioning(visit_occurrence_id" in _plan(profile) and ", 10), REPARTITION_BY_NUM" in _plan(profile)


def test_univariate_fits_of_rows_equal_those_of_cells(spark):
    rnd = random.Random(8)
    names = ["a", "twice", "holey", "readmission", "apart", "zero", "twice"]
    rows = []
    for e in range(500):
        a, y = rnd.gauss(0, 1), float(rnd.random() < 0.4)
        rows.append((e, [a + y, float(e % 3), None if e == 7 else a, y, 2 * y - 1, 0.0, 200 * a + y]))
    table = spark.createDataFrame(rows, "encounter long, values array<double>").repartition(5)
    want = {r["feature"]: r for r in S.univariate_logit_of_cells(S.labelled_cells_of_rows(table, names)).collect()}
    got = {r["feature"]: r for r in univariate_logit_of_rows(table, names).collect()}
    assert got.keys() == want.keys() and {f for f in got if got[f]["fit_ok"]} == {"a", "twice"}
    for f in got:
        assert [v is None for v in got[f]] == [v is None for v in want[f]]
        assert [v for v in got[f][1:] if v is not None] == pytest.approx([v for v in want[f][1:] if v is not None], rel=1e-7)
    assert univariate_logit_of_rows(table.limit(0), names).isEmpty() and univariate_logit_of_rows(table, ["x"] * 7).isEmpty()


def test_forest_for_importances_leaves_its_nodes_on_the_executors(spark):
    rows = [(e, float(e % 3 == 0), Vectors.dense([e % 3, e % 7])) for e in range(200)]
    data = spark.createDataFrame(rows, ["encounter", "label", "features"])
    whole, slim = M.forest(5).fit(data), M.forest(5, scores=False).fit(data)
    assert M.importances(slim, ["a", "b"]) == M.importances(whole, ["a", "b"])
    assert slim.trees.column_names == ["tree", "importance"]


def test_coded_measurements_are_completed_with_zeros(spark):
    described = "feature string, source string, statistic string, concept_id long, value_concept_id long"
    none = spark.createDataFrame([], f"encounter long, value double, block string, {described}")
    cells = [(1, 3.0, "count_5_6", 6), (1, 1.0, "last_5_6", 6), (2, 2.0, "count_5_7", 7), (2, 1.0, "unknown", 8)]
    coded = spark.createDataFrame(
        [(e, v, f, "measurement", f.split("_")[0], 5, c) for e, v, f, c in cells], f"encounter long, value double, {described}"
    )
    names = ["count_5_6", "count_5_7", "last_5_6", "learned"]
    made = A.continuous_cells(none, none, coded, names)
    assert _plan(made).count("Join") == 1  # with the descriptions; encounters are not joined with names
    want = {(e, n): 0.0 for e in (1, 2) for n in names} | {(e, f): v for e, v, f, _ in cells if f in names}
    rows = made.collect()
    assert {(r["encounter"], r["feature"]): r["value"] for r in rows} == want and len(rows) == 8
    assert {r["value_concept_id"] for r in rows if r["feature"] == "count_5_7"} == {7}


def test_rows_of_a_forest_reach_the_driver_compressed(spark, monkeypatch):
    rows = [(e, [0.0] * 50 + [float(e)]) for e in range(2_000)]
    table = spark.createDataFrame(rows, "encounter long, x array<float>").repartition(3)
    sent, collect = [], DataFrame.toArrow
    monkeypatch.setattr(DataFrame, "toArrow", lambda df: sent.append(collect(df)) or sent[-1])
    got = Fo._collected(table).sort_by("encounter")
    assert list(zip(got["encounter"].to_pylist(), got["x"].to_pylist())) == rows
    assert sum(t.nbytes for t in sent) < got.nbytes / 5
    assert Fo._collected(table.where("encounter < 0")).column_names == ["encounter", "x"]


def test_logistic_fit_has_few_tasks(spark):
    data = spark.range(100).withColumnRenamed("id", "encounter").repartition(20)
    settings = DEFAULT.with_(partition_rows=5, logistic_partition_rows=40)
    assert M.rows_for(M.logistic(100), data, 100, settings).rdd.getNumPartitions() == 3
    assert M.rows_for(M.neural(1), data, 100, settings).rdd.getNumPartitions() == 20


def test_feature_rows_are_completed_without_sorting_cells(spark):
    info = spark.createDataFrame([(e, e, None, 1) for e in range(5)], "encounter long, person_id long, careunit string, readmission int")
    people = spark.createDataFrame([(e, "age", 50.0) for e in range(4)], "person_id long, feature string, value double")
    cells = "encounter long, feature string, value double"
    nan = float("nan")
    measured = spark.createDataFrame([(0, "m", 5.0), (0, "m", None), (1, "m", nan), (1, "m", 7.0), (2, "m", nan)], cells)
    counted = spark.createDataFrame([(0, "c", 2.0), (1, "c", None)], cells)
    state = [Row(feature="c", block="categorical", mean=None, std=None), Row(feature="m", block="continuous", mean=3.0, std=2.0)]
    rows = A.feature_rows(info, people, measured, counted, state)
    assert "array_sort" not in _plan(rows)
    got = {r["encounter"]: r["values"] for r in rows.collect()}
    assert got.keys() == {0, 1, 2, 3} and got[0] == [2.0, 0.0] and got[1] == [0.0, 2.0] and got[3] == [0.0, 0.0]
    assert got[2][0] == 0.0 and got[2][1] != got[2][1]


def test_network_passes_are_averaged_on_the_executors(spark, monkeypatch):
    rnd = random.Random(9)
    rows = [(float(rnd.random() < 0.4), Vectors.dense([rnd.gauss(0, 1), rnd.gauss(0, 1)])) for _ in range(150)]
    data = spark.createDataFrame(rows, ["label", "features"]).repartition(5).persist()
    network = M.neural(2, hidden=(20, 30), epochs=6)
    parts: dict[int, list] = {}
    for r in data.withColumn("part", F.spark_partition_id()).collect():
        parts.setdefault(r["part"], []).append((r["features"].toArray(), r["label"]))

    sent = []
    for kind in (RDD, type(data)):
        collect = kind.collect
        monkeypatch.setattr(kind, "collect", lambda it, collect=collect: sent.append(collect(it)) or sent[-1])
    weights = network.fit(data).weights
    assert len(pickle.dumps(sent)) < 2 * weights.nbytes  # the weights once, not after each of the passes

    flat = N.first_weights(network.sizes, network.seed)
    state = np.concatenate([flat, np.zeros(2 * len(flat) + 1, np.float32)])
    for epoch in range(6):
        packed = [
            {"part": p, "x": np.array([x for x, _ in own], np.float32).tobytes(), "y": np.array([y for _, y in own], np.float32).tobytes()}
            for p, own in parts.items()
        ]
        batch = pa.RecordBatch.from_pylist([row | {"state": state.tobytes()} for row in packed])
        after = [np.frombuffer(b["state"][0].as_py(), np.float32) for b in network._passes(range(epoch, epoch + 1))([batch])]
        total = np.sum(after, axis=0, dtype=float)
        assert total[-1] == 150
        state = (total[:-1] / total[-1]).astype(np.float32)
    assert weights == pytest.approx(state[: len(flat)], abs=1e-5) and np.abs(weights - flat).max() > 1e-3
    data.unpersist()
    assert (network.fit(data.limit(0)).weights == flat).all()
