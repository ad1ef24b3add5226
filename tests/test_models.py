"""Selection and model steps agree with Spark's own estimators; the split is repeatable."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from cohortlab.operators import forest as Fo
from cohortlab.operators import metrics as Me
from cohortlab.operators import models as M
from cohortlab.operators import network as N
from cohortlab.operators import selection as S


def _matrix(spark, n=400, seed=3):
    rnd = random.Random(seed)
    cells = []
    for e in range(n):
        a = rnd.gauss(0, 1)
        b = rnd.choice([0.0, 0.0, 1.0, 2.0])
        y = 1.0 if rnd.random() < 1 / (1 + pow(2.718281828, -(1.2 * a + 0.4 * b - 0.3))) else 0.0
        cells += [(e, "a", a), (e, "b", b), (e, "zero", 0.0), (e, "sep", 1.0 if y else -1.0), (e, "readmission", y)]
        cells.append((e, "holey", None if e == 5 else a))
    return spark.createDataFrame(cells, "encounter long, feature string, value double")


def test_univariate_logit_matches_glm(spark):
    m = _matrix(spark)
    got = {r["feature"]: r for r in S.univariate_logit(m).collect()}
    assert not got["zero"]["fit_ok"] and not got["holey"]["fit_ok"] and not got["sep"]["fit_ok"]
    assert "readmission" not in got
    for f in ("a", "b"):
        data = m.where(F.col("feature") == f).select("encounter", F.col("value").alias("x")).join(
            m.where(F.col("feature") == "readmission").select("encounter", F.col("value").alias("label")), "encounter"
        )
        vec = VectorAssembler(inputCols=["x"], outputCol="features").transform(data)
        glm = GeneralizedLinearRegression(family="binomial", link="logit", fitIntercept=False).fit(vec)
        assert got[f]["beta"] == pytest.approx(glm.coefficients[0], rel=1e-6)
        assert got[f]["std_error"] == pytest.approx(glm.summary.coefficientStandardErrors[0], rel=1e-5)
        assert got[f]["p_value"] == pytest.approx(glm.summary.pValues[0], rel=1e-4, abs=1e-12)
        assert got[f]["kept"] == (got[f]["p_value"] <= 0.001)


def test_auc_equals_evaluator(spark):
    rnd = random.Random(7)
    rows = [("m", int(rnd.random() < 0.3), round(rnd.random(), 2)) for _ in range(500)]
    scores = spark.createDataFrame(rows, "model string, label int, score double")
    ours = Me.roc_auc(scores).collect()[0]["auc"]
    theirs = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(
        scores.withColumn("label", F.col("label").cast("double"))
    )
    assert ours == pytest.approx(theirs, abs=1e-9)


def test_split_is_repeatable_and_near_share(spark):
    enc = spark.range(20000).withColumnRenamed("id", "encounter")
    a = M.train_test_split(enc, 0.2, 11)
    b = M.train_test_split(enc, 0.2, 11)
    assert a.exceptAll(b).count() == 0
    share = a.agg(F.avg(F.col("is_test").cast("double"))).collect()[0][0]
    assert abs(share - 0.2) < 0.01
    assert a.count() == 20000


def test_forward_selection_first_step_matches_brute_force(spark):
    from pyspark.ml.classification import LogisticRegression

    from cohortlab.operators.forward import forward_select

    rnd = random.Random(5)
    cells = []
    for e in range(300):
        xs = {f: rnd.gauss(0, 1) for f in ("a", "b", "c", "d")}
        z = 1.5 * xs["b"] - 0.8 * xs["d"]
        y = 1.0 if rnd.random() < 1 / (1 + pow(2.718281828, -z)) else 0.0
        cells += [(e, f, v) for f, v in xs.items()] + [(e, "readmission", y)]
    m = spark.createDataFrame(cells, "encounter long, feature string, value double")
    steps = forward_select(m, ["a", "b", "c", "d"], 1.0, 5, 9)
    got = [r["feature"] for r in steps.orderBy("step").collect()]
    assert len(got) == 2 and len(set(got)) == 2

    vec = S.to_vectors(m, ["a", "b", "c", "d"]).withColumn(
        "fold", F.pmod(F.xxhash64(F.col("encounter"), F.lit(10)), F.lit(5)).cast("int")
    )
    from pyspark.ml.feature import VectorSlicer

    best, best_acc = None, -1.0
    for i, f in enumerate(["a", "b", "c", "d"]):
        one = VectorSlicer(inputCol="features", outputCol="x1", indices=[i]).transform(vec)
        accs = []
        for k in range(5):
            train, test = one.where(F.col("fold") != k), one.where(F.col("fold") == k)
            lr = LogisticRegression(
                featuresCol="x1", labelCol="label", regParam=1.0 / train.count(), standardization=False,
                maxIter=500, tol=1e-12,
            ).fit(train)
            pred = lr.transform(test)
            accs.append(pred.where(F.col("prediction") == F.col("label")).count() / test.count())
        acc = sum(accs) / len(accs)
        if acc > best_acc:
            best, best_acc = f, acc
    assert got[0] == best


def test_network_gradient_is_the_slope_of_the_loss():
    rng = np.random.default_rng(1)
    sizes = [4, 5, 6, 1]
    flat = N.first_weights(sizes, 2).astype(float) + rng.normal(0, 0.05, len(N.first_weights(sizes, 2)))
    x, y, kept = rng.normal(size=(9, 4)), rng.integers(0, 2, 9).astype(float), rng.integers(0, 2, (9, 5)) / 0.7
    got = N.gradient(flat, sizes, x, y, 0.1, kept)
    for i in range(len(flat)):
        up, down = flat.copy(), flat.copy()
        up[i] += 1e-6
        down[i] -= 1e-6
        slope = (N.loss(up, sizes, x, y, 0.1, kept) - N.loss(down, sizes, x, y, 0.1, kept)) / 2e-6
        assert got[i] == pytest.approx(slope, abs=1e-6)


def test_network_learns_and_is_saved(spark, tmp_path):
    rnd = random.Random(4)
    rows = []
    for e in range(600):
        x = [rnd.gauss(0, 1) for _ in range(3)]
        rows.append((e, float(x[0] > x[1]), Vectors.dense(x)))
    data = spark.createDataFrame(rows, ["encounter", "label", "features"]).repartition(3, "encounter")
    model = M.fit_all({"neural": M.neural(3)}, data)["neural"]
    scores = {r["encounter"]: r["score"] for r in M.score(model, data).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert Me.roc_auc(M.score(model, data).withColumn("model", F.lit("m"))).first()["auc"] > 0.95
    M.save(model, spark, str(tmp_path / "network"))
    again = N.NetworkModel.load(spark, str(tmp_path / "network"))
    assert {r["encounter"]: r["score"] for r in M.score(again, data).collect()} == scores


def _gini(y):
    return 2 * y.sum() * (1 - y.mean()) if len(y) else 0.0


def test_first_split_is_the_best_of_all():
    rng = np.random.default_rng(6)
    x = rng.integers(0, 6, (60, 4)).astype(np.float32)
    y = (x[:, 2] + rng.normal(size=60) > 3).astype(float)
    decrease, column, cut = Fo._best_split(x, y)
    every = [(_gini(y) - _gini(y[x[:, c] <= v]) - _gini(y[x[:, c] > v]), c) for c in range(4) for v in range(6)]
    assert decrease == pytest.approx(max(every)[0]) and decrease == pytest.approx(
        _gini(y) - _gini(y[x[:, column] <= cut]) - _gini(y[x[:, column] > cut])
    )
    assert Fo._best_split(np.ones((5, 2), np.float32), np.array([0, 1, 0, 1, 1.0])) is None


def test_trees_grow_until_leaves_are_pure_or_rows_equal():
    rng = np.random.default_rng(7)
    x = np.repeat(np.arange(300, dtype=np.float32), 2)[:, None]  # alternating labels: no cut helps much, so trees get deep
    y = np.repeat(np.arange(300) % 2, 2).astype(float)
    y[0] = 1 - y[1]  # two equal rows of different label
    feature, threshold, left, share, importance = Fo.grow(np.hstack([x, 0 * x]), y, rng)
    leaves = share[feature < 0]
    assert sorted(leaves[(leaves > 0) & (leaves < 1)]) == [0.5]
    assert list(importance) == [1, 0]


def test_forest_learns_and_is_saved(spark, tmp_path):
    rnd = random.Random(4)
    rows = [(e, float(e % 3 == 0), Vectors.dense([rnd.gauss(2 * (e % 3 == 0), 0.3), rnd.gauss(0, 1)])) for e in range(300)]
    data = spark.createDataFrame(rows, ["encounter", "label", "features"])
    model = M.fit_all({"forest": M.forest(20)}, data)["forest"]
    scores = {r["encounter"]: r["score"] for r in M.score(model, data).collect()}
    assert all((scores[e] > 0.5) == (e % 3 == 0) for e in scores)
    assert dict(M.importances(model, ["a", "b"]))["a"] > 0.9
    M.save(model, spark, str(tmp_path / "forest"))
    again = Fo.ForestModel.load(spark, str(tmp_path / "forest"))
    assert {r["encounter"]: r["score"] for r in M.score(again, data).collect()} == scores


def test_features_differing_only_in_case_stay_apart(spark):
    # care units spelled with different letter case are different one-hot features
    names = ["unit_MEDICAL ICU", "unit_Medical ICU", "unit_medical icu"]
    cells = []
    for e in range(6):
        for i, f in enumerate(names):
            cells.append((e, 10 + e, f, 1.0 if e % 3 == i else 0.0))
        cells.append((e, 10 + e, "readmission", float(e % 2)))
    m = spark.createDataFrame(cells, "encounter long, person_id long, feature string, value double")
    vec = {r["encounter"]: (r["label"], list(r["features"])) for r in S.to_vectors(m, names).collect()}
    assert vec == {e: (float(e % 2), [1.0 if e % 3 == i else 0.0 for i in range(3)]) for e in range(6)}
    assert len(S.correlation_matrix(m, names).collect()) == 3

    from cohortlab.operators.assemble import wide

    w = wide(m, names)
    assert w.columns == ["encounter", "person_id", "unit_MEDICAL ICU", "unit_Medical ICU__2", "unit_medical icu__3"]
    got = {tuple(r) for r in w.collect()}
    assert got == {(e, 10 + e, *[1.0 if e % 3 == i else 0.0 for i in range(3)]) for e in range(6)}
