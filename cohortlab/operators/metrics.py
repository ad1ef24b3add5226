"""Exact evaluation of score rows: ROC AUC, ROC curve, accuracy, calibration.

Scores are first reduced to one row per (model, distinct score) with its
positive and negative counts; the ranks and the cumulative counts along the
curve are running sums over that table (`operators.scan.running_sum`), which
splits a long score list into ordered blocks instead of one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.scan import By, running_sum


def _range() -> Column:
    """Scores in ranges of a thousandth: one model can have as many scores as there are encounters."""
    return F.floor(F.col("score") * 1000)


def _per_score(scores: DataFrame) -> DataFrame:
    return scores.groupBy("model", "score").agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("label") == 1, 0).otherwise(1)).alias("neg"),
    )


def roc_auc(scores: DataFrame) -> DataFrame:
    """(model, auc) by the rank-sum formula with tied scores sharing their average rank;
    NULL when one class is absent."""
    per = _per_score(scores).withColumn("cnt", F.col("pos") + F.col("neg"))
    ranked = running_sum(per, ["model"], [By("score")], {"before": F.col("cnt")}, inclusive=False, period=_range())
    avg_rank = F.col("before") + (F.col("cnt") + F.lit(1)) / F.lit(2.0)
    agg = ranked.groupBy("model").agg(
        F.sum(F.col("pos") * avg_rank).alias("rank_sum"), F.sum("pos").alias("n1"), F.sum("neg").alias("n0")
    )
    n1, n0 = F.col("n1").cast("double"), F.col("n0").cast("double")
    auc = F.try_divide(F.col("rank_sum") - n1 * (n1 + F.lit(1.0)) / F.lit(2.0), n1 * n0)
    return agg.select("model", F.when((F.col("n1") > 0) & (F.col("n0") > 0), auc).alias("auc"))


def roc_curve(scores: DataFrame) -> DataFrame:
    """(model, threshold, fpr, tpr) at every distinct score, plus (+inf, 0, 0) per model."""
    per = _per_score(scores)
    cum = running_sum(
        per, ["model"], [By("score", ascending=False)], {"tp": F.col("pos"), "fp": F.col("neg")}, period=_range()
    )
    totals = per.groupBy("model").agg(F.sum("pos").alias("n1"), F.sum("neg").alias("n0"))
    pts = cum.join(totals, "model").select(
        "model", F.col("score").alias("threshold"),
        F.try_divide(F.col("fp").cast("double"), F.col("n0").cast("double")).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("n1").cast("double")).alias("tpr"),
    )
    start = totals.select(
        "model", F.lit(float("inf")).alias("threshold"),
        F.when(F.col("n0") > 0, F.lit(0.0)).alias("fpr"), F.when(F.col("n1") > 0, F.lit(0.0)).alias("tpr"),
    )
    return start.unionByName(pts)


def accuracy(scores: DataFrame, cutoff: float = 0.5) -> DataFrame:
    """(model, n_train, accuracy): share of rows whose prediction (score >= cutoff) equals the label."""
    correct = ((F.col("score") >= F.lit(cutoff)).cast("int") == F.col("label")).cast("int")
    return scores.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_train"), F.avg(correct).alias("accuracy")
    )


def calibration(scores: DataFrame, groups: int = 10) -> DataFrame:
    """(model, risk_group, n, mean_score, observed_rate): predicted and observed risk by group of scores.

    Each model's rows are ordered by score, ties by encounter, and cut into `groups` groups
    whose sizes differ by one at most, larger ones first.  A row's rank is the number of lower
    scores plus its rank among the equal ones.  Both are running counts over ranges, so neither
    a model nor a score that many encounters share has to pass through one task.
    """
    per = scores.groupBy("model", "score").agg(F.count("*").alias("_n"))
    lower = running_sum(per, ["model"], [By("score")], {"_lower": F.col("_n")}, inclusive=False, period=_range())
    ties = running_sum(
        scores, ["model", "score"], [By("encounter")], {"_tied": F.lit(1)}, inclusive=False,
        period=F.floor(F.col("encounter") / 100_000),
    )
    sizes = scores.groupBy("model").agg(F.count("*").alias("_all"))
    rank = F.col("_lower") + F.col("_tied")
    # the first `_all % groups` groups hold one row more than the others
    size, larger = F.floor(F.col("_all") / groups), F.col("_all") % groups
    in_larger = larger * (size + 1)
    group = F.when(rank < in_larger, F.floor(rank / (size + 1))).otherwise(larger + F.floor(F.try_divide(rank - in_larger, size)))
    return (
        ties.join(lower.select("model", "score", "_lower"), ["model", "score"])
        .join(F.broadcast(sizes), "model")
        .groupBy("model", (group + 1).cast("int").alias("risk_group"))
        .agg(F.count("*").alias("n"), F.avg("score").alias("mean_score"), F.avg((F.col("label") == 1).cast("int")).alias("observed_rate"))
    )
