"""Readmission models on the selected features: split, fit, score.

* logistic: L2-penalised logistic regression with intercept, fitted by `pyspark.ml`,
  which sums gradients over the partitions.  The penalty "C = 1 on the summed
  log-loss" is Spark's objective (mean log-loss plus regParam/2 |w|^2) with
  regParam = 1 / (C n), standardisation off.
* forest: 100 trees, sqrt(p) features per split, grown until their leaves are pure
  (`operators.forest`); Spark's own trees end at a depth of 30.
* neural: a feed-forward network p -> 100 -> 1000 -> 1 with rectified units,
  dropout and a weight penalty (`operators.network`), 80 passes.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.config import DEFAULT, Settings
from cohortlab.operators.forest import Forest, ForestModel
from cohortlab.operators.network import Network, NetworkModel

MODELS = ("logistic", "forest", "neural")


def train_test_split(encounters: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """(encounter, is_test): a seeded hash of the encounter decides, so the split is
    random but repeatable, needs no shuffle and survives recomputation."""
    bucket = F.pmod(F.xxhash64(F.col("encounter"), F.lit(seed)), F.lit(1_000_000))
    return encounters.select("encounter").distinct().select(
        "encounter", (bucket < F.lit(int(round(test_share * 1_000_000)))).alias("is_test")
    )


def logistic(n_train: int, c: float = 1.0) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features", labelCol="label", regParam=1.0 / (c * max(n_train, 1)),
        elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=200, tol=1e-9,
    )


def forest(n_trees: int = 100, seed: int = 42, scores: bool = True) -> Forest:
    return Forest(n_trees, seed, scores)


def neural(n_features: int, hidden: tuple[int, ...] = (100, 1000), epochs: int = 80, seed: int = 42) -> Network:
    return Network(max(n_features, 1), hidden, epochs, seed)


def training_input(train: DataFrame, partitions: int) -> DataFrame:
    """`train` in a number of partitions that depends on the data only, persisted for the fits' repeated passes.

    Rows are hashed by encounter and sorted within partitions, so the network's
    batches hold the same rows on every run and every machine."""
    return train.repartition(partitions, "encounter").sortWithinPartitions("encounter").persist(StorageLevel.MEMORY_AND_DISK)


def bounded_rows(train: DataFrame, n: int, rows: int) -> DataFrame:
    """About `rows` of the `n` rows of `train` at most, chosen by a hash of the encounter."""
    return train.where(F.pmod(F.xxhash64("encounter"), F.lit(1_000_003)) < min(1.0, rows / max(n, 1)) * 1_000_003)


def rows_for(estimator, data: DataFrame, n: int, settings: Settings) -> DataFrame:
    """The `n` rows of `data` in the form that suits the estimator."""
    if isinstance(estimator, Forest):
        return bounded_rows(data, n, settings.forest_rows)
    if isinstance(estimator, Network):
        return data
    # hundreds of short passes, in which every task reports to Spark's driver
    return data.coalesce(max(1, math.ceil(n / settings.logistic_partition_rows)))


def fit_all(estimators: dict, train: DataFrame, settings: Settings = DEFAULT) -> dict:
    """Fit every estimator of `estimators` (name -> estimator) on one persisted copy of `train`."""
    n = train.count()
    data = training_input(train, max(1, math.ceil(n / settings.partition_rows)))
    try:
        return {name: e.fit(rows_for(e, data, n, settings)) for name, e in estimators.items()}
    finally:
        data.unpersist()


def score(model, data: DataFrame) -> DataFrame:
    """(encounter, label, score): the predicted probability of readmission."""
    if isinstance(model, (ForestModel, NetworkModel)):
        return model.score(data)
    out = model.transform(data)
    return out.select(
        "encounter", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("score"),
    )


def save(model, spark: SparkSession, path: str) -> None:
    """Write a fitted model, replacing earlier output."""
    if isinstance(model, (ForestModel, NetworkModel)):
        model.save(spark, path)
    else:
        model.write().overwrite().save(path)


def importances(model: ForestModel, features: list[str]) -> list[tuple[str, float]]:
    """(feature, importance) of a fitted forest: mean impurity decrease, normalised to sum 1."""
    return list(zip(features, model.importances().tolist()))
