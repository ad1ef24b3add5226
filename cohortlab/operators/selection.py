"""Feature selection: univariate logistic filter, correlation prune, forest importance.

Univariate filter.  For every feature x a logistic model of readmission
without intercept, P(y=1) = 1 / (1 + exp(-beta x)), is fitted by Newton's
method — for all features at once.  Each Newton pass is one aggregation over
the long table, grouped by feature:

    g = sum x (y - p),   h = sum x^2 p (1 - p),   beta <- beta + g / h

A cell with x = 0 adds nothing to g or h, so only non-zero cells are read.
The per-feature coefficients are a small table (one row per feature) that is
carried on the driver between passes and broadcast into the next one; the data
itself never leaves the executors.  A finite maximiser exists exactly when,
among the non-zero cells, some cell argues against beta -> +inf (x > 0, y = 0
or x < 0, y = 1) and some against beta -> -inf; features failing that, with a
NULL cell, or zero everywhere are reported with fit_ok = false.

Correlation.  Pearson correlations of the selected features come from
`pyspark.ml.stat.Correlation` on an assembled vector column (a distributed
Gram-matrix aggregation), never from pairing the features of each encounter.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.operators.assemble import indexed_wide
from cohortlab.sources.files import run_dir, write_table

LABEL = "readmission"

_COEF_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("beta", T.DoubleType()),
        T.StructField("std_error", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("fit_ok", T.BooleanType()),
        T.StructField("kept", T.BooleanType()),
    ]
)


def _softplus(t):
    """log(1 + exp(t)) without overflow."""
    return F.log1p(F.exp(-F.abs(t))) + F.greatest(t, F.lit(0.0))


def labelled_cells(matrix: DataFrame) -> DataFrame:
    """(encounter, feature, x, y): every non-label cell with the encounter's label."""
    y = matrix.where(F.col("feature") == LABEL).select("encounter", F.col("value").alias("y"))
    return matrix.where(F.col("feature") != LABEL).join(y, "encounter").select(
        "encounter", "feature", F.col("value").alias("x"), "y"
    )


def labelled_cells_of_rows(rows: DataFrame, names: list[str]) -> DataFrame:
    """`labelled_cells` from one row of values per encounter, where the label is at hand without a join."""
    listed = F.array(*[F.lit(n) for n in names]).cast("array<string>")
    y = F.get("values", F.lit(names.index(LABEL) if LABEL in names else -1)).alias("y")
    cells = rows.select("encounter", y, F.posexplode("values").alias("_i", "x"))
    return cells.select("encounter", F.get(listed, F.col("_i")).alias("feature"), "x", "y").where(
        (F.col("feature") != LABEL) & F.lit(LABEL in names)
    )


def univariate_logit(matrix: DataFrame, p_threshold: float = 0.001, max_iter: int = 100, tol: float = 1e-10) -> DataFrame:
    """(feature, beta, std_error, z, p_value, fit_ok, kept) for every feature but the label."""
    return univariate_logit_of_cells(labelled_cells(matrix), p_threshold, max_iter, tol)


def univariate_logit_of_cells(
    cells: DataFrame, p_threshold: float = 0.001, max_iter: int = 100, tol: float = 1e-10
) -> DataFrame:
    """`univariate_logit` of labelled cells."""
    spark = cells.sparkSession
    x, y = F.col("x"), F.col("y")
    checks = cells.groupBy("feature").agg(
        F.count(F.when(x.isNull(), 1)).alias("n_null"),
        F.count(F.when(x != 0, 1)).alias("n_nonzero"),
        F.count(F.when(((x > 0) & (y == 0)) | ((x < 0) & (y == 1)), 1)).alias("against_pos"),
        F.count(F.when(((x > 0) & (y == 1)) | ((x < 0) & (y == 0)), 1)).alias("against_neg"),
    )
    status = {
        r["feature"]: (r["n_null"] == 0 and r["n_nonzero"] > 0 and r["against_pos"] > 0 and r["against_neg"] > 0)
        for r in checks.collect()
    }
    ok = [f for f, good in status.items() if good]
    if not ok:
        return coefficients(spark, status, {}, {}, p_threshold)
    ok_df = spark.createDataFrame([(f,) for f in ok], "feature string")
    nonzero = write_table(
        cells.where(x != 0).join(F.broadcast(ok_df), "feature", "left_semi").select("feature", "x", "y"),
        run_dir(spark, "univariate"),
    ).persist(StorageLevel.MEMORY_AND_DISK)  # every Newton pass rescans it; the written copy backs it

    def sums(beta: dict[str, float]) -> list:
        coef = spark.createDataFrame(list(beta.items()), "feature string, beta double")
        t = F.col("beta") * x
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-t))
        return (
            nonzero.join(F.broadcast(coef), "feature")
            .groupBy("feature")
            .agg(
                F.sum(x * (y - p)).alias("g"),
                F.sum(x * x * p * (F.lit(1.0) - p)).alias("h"),
                F.sum(y * t - _softplus(t)).alias("ll"),
            )
            .collect()
        )

    beta, h_at = newton(ok, sums, max_iter, tol)
    nonzero.unpersist()
    return coefficients(spark, status, beta, h_at, p_threshold)


def newton(features: list[str], sums: Callable, max_iter: int, tol: float) -> tuple[dict, dict]:
    """Coefficient and curvature of each feature; the curvature is None where the fit did not converge.

    `sums` takes the coefficients of the features still moving and gives (feature, g, h, log-likelihood) of each.
    """
    beta = {f: 0.0 for f in features}
    h_at = {f: None for f in features}
    last_ll = {f: -math.inf for f in features}
    prev_beta = dict(beta)
    active = set(features)
    for _ in range(max_iter):
        if not active:
            break
        for f, g, h, ll in sums({f: beta[f] for f in active}):
            if ll < last_ll[f] - 1e-12 * (1.0 + abs(last_ll[f])):
                # the last step overshot: go back half way
                beta[f] = 0.5 * (beta[f] + prev_beta[f])
                continue
            last_ll[f] = ll
            h_at[f] = h
            if not h or h <= 0:
                active.discard(f)
                continue
            step = g / h
            prev_beta[f] = beta[f]
            beta[f] = beta[f] + step
            if abs(step) <= tol * (1.0 + abs(beta[f])):
                beta[f] = prev_beta[f]
                active.discard(f)
    for f in active:
        h_at[f] = None  # not converged: no fit, rather than an unfinished one
    return beta, h_at


def coefficients(spark: SparkSession, status: dict[str, bool], beta: dict, h_at: dict, p_threshold: float) -> DataFrame:
    """The table of `univariate_logit` from the fits; `status` tells which features can have one."""
    rows = []
    for f, good in sorted(status.items()):
        h = h_at.get(f)
        if not good or not h or h <= 0 or not math.isfinite(beta[f]):
            rows.append((f, None, None, None, None, False, False))
            continue
        se = 1.0 / math.sqrt(h)
        z = beta[f] / se
        pv = math.erfc(abs(z) / math.sqrt(2.0))
        rows.append((f, beta[f], se, z, pv, True, bool(pv <= p_threshold)))
    return spark.createDataFrame(rows, _COEF_SCHEMA)


def to_vectors(matrix: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    """(encounter, label, <out> vector) over the named features, in their order.

    Without features the vector is a single 0, from which a model learns the share of readmissions.
    """
    cols = features + [LABEL]
    wide = indexed_wide(matrix.where(F.col("feature").isin(cols)), ["encounter"], cols)
    wide = wide.withColumn("label", F.col(f"_f{len(features)}").cast("double"))
    inputs = [f"_f{i}" for i in range(len(features))]
    if not inputs:
        inputs, wide = ["_none"], wide.withColumn("_none", F.lit(0.0))
    return VectorAssembler(inputCols=inputs, outputCol=out, handleInvalid="keep").transform(wide).select(
        "encounter", "label", out
    )


def vectors_of_rows(rows: DataFrame, names: list[str], features: list[str]) -> DataFrame:
    """`to_vectors` from one row of values per encounter, in the order of `names`, without a shuffle."""
    at = {name: i for i, name in reversed(list(enumerate(names)))}
    places = F.array(*[F.lit(at.get(f, -1)) for f in features])
    picked = F.transform(places, lambda i: F.coalesce(F.get("values", i), F.lit(math.nan))) if features else F.array(F.lit(0.0))
    label = F.get("values", F.lit(at.get(LABEL, -1)))
    return rows.select("encounter", label.alias("label"), array_to_vector(picked).alias("features"))


def correlation_matrix(matrix: DataFrame, features: list[str]) -> DataFrame:
    """(feature_a, feature_b, abs_r) for every pair a < b (code point order); NULL for a constant feature."""
    return correlations(to_vectors(matrix, sorted(features)), sorted(features))


def correlations(vec: DataFrame, names: list[str]) -> DataFrame:
    """`correlation_matrix` of vectors over the sorted `names`."""
    spark = vec.sparkSession
    schema = "feature_a string, feature_b string, abs_r double"
    if len(names) < 2:
        return spark.createDataFrame([], schema)
    r = Correlation.corr(vec, "features", "pearson").head()[0].toArray()
    # one row per feature leaves the driver; the pairs are made on the executors
    rows = spark.createDataFrame([(i, a, r[i].tolist()) for i, a in enumerate(names)], "i int, feature_a string, r array<double>")
    pairs = rows.select("i", "feature_a", F.posexplode("r").alias("j", "r")).where(F.col("j") > F.col("i"))
    listed = F.array(*[F.lit(n) for n in names])
    return pairs.select("feature_a", listed[F.col("j")].alias("feature_b"), F.when(~F.isnan("r"), F.abs("r")).alias("abs_r"))


def correlation_prune(selected: DataFrame, pairs: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Selected features minus every a that has a later b with abs_r(a, b) >= threshold."""
    dropped = pairs.where(F.col("abs_r") >= F.lit(threshold)).select(F.col("feature_a").alias("feature")).distinct()
    return selected.select("feature").join(dropped, "feature", "left_anti")
