"""Greedy forward feature selection for an L2 logistic model, by 5-fold cross-validation.

Each round tries every remaining candidate: for candidate c and fold f a
logistic model with intercept on the chosen features plus c is fitted on the
rows outside fold f (objective: half the squared weights, intercept excluded,
plus C times the summed log-loss) and scored by accuracy on fold f.  The
candidate with the best mean accuracy joins the chosen set.

All |candidates| x 5 models of a round are fitted together by quasi-Newton steps.
A round starts from the weights of the features chosen so far.  One pass over the
data gives each fold's Hessian there, over all candidates; every model starts with
its part of it and improves it from the gradients that follow.  A further pass
multiplies the rows with the weights of all models at once and gives their gradients
and their accuracy on the rows left out.  Sums are made on the executors; what reaches
the driver has a few numbers per model and feature, however large the table is.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.selection import to_vectors
from cohortlab.sources.files import run_dir, write_table

_BLOB = "blob binary"
#: rows in a file of the prepared table, so that the passes spread over the cores
_FILE_ROWS = 16_384

# the per-partition kernels below run in Python workers: ship them by value so
# executors need numpy and pyarrow but not this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _rows(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A batch's features after a column of ones, labels and folds."""
    x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return np.hstack([np.ones((len(x), 1)), x]), batch.column("label").to_numpy(), batch.column("fold").to_numpy()


def _share(odds: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(odds, -700, 700)))


def _curvature(weights: np.ndarray):
    """Function of a partition's rows: by fold, gradient and Hessian of the model `weights[fold]` on the other rows."""
    folds, width = weights.shape

    def run(batches):
        out = np.zeros((folds, width + 1, width))
        for batch in batches:
            x, y, fold = _rows(batch, width - 1)
            for f in range(folds):
                xm, ym = x[fold != f], y[fold != f]
                p = _share(xm @ weights[f])
                out[f, 0] += xm.T @ (p - ym)
                out[f, 1:] += xm.T @ (xm * (p * (1 - p))[:, None])
        yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], ["blob"])

    return run


def _gradients(weights: np.ndarray):
    """Function of a partition's rows: by fold and model, the gradient on the other rows, then the
    rows of the fold itself that the model gets right and their number."""
    folds, width, models = weights.shape

    def run(batches):
        out = np.zeros((folds, width + 2, models))
        for batch in batches:
            x, y, fold = _rows(batch, width - 1)
            for f in range(folds):
                own = fold == f
                out[f, :width] += x[~own].T @ (_share(x[~own] @ weights[f]) - y[~own, None])
                out[f, width] += (((x[own] @ weights[f]) >= 0.0) == (y[own, None] > 0.5)).sum(axis=0)  # probability >= 0.5
                out[f, width + 1] += own.sum()
        yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], ["blob"])

    return run


def summed_over_partitions(blobs: DataFrame) -> np.ndarray:
    """Sum of the arrays that the rows of `blobs` hold as bytes.

    The last sum is made on an executor too: one array reaches the driver, however many partitions there are.
    """
    groups = max(1, math.isqrt(blobs.rdd.getNumPartitions()))
    arrays = blobs.rdd.mapPartitionsWithIndex(lambda i, rows: ((i % groups, np.frombuffer(r.blob)) for r in rows))
    if groups > 1:
        arrays = arrays.reduceByKey(np.add, groups).map(lambda group: (0, group[1]))
    return arrays.reduceByKey(np.add, 1).values().collect()[0]


def _fit_and_score(data: DataFrame, chosen: list[int], cands: list[int], start: np.ndarray, c_penalty: float, max_passes: int, tol: float):
    """(weights, right, rows) by fold and candidate of the models on `chosen` and one candidate each.

    `start` has the weights of the model on `chosen` by fold.  All weights are listed by feature, after the intercept.
    """
    folds, width = start.shape
    used = np.array([[0, *[i + 1 for i in chosen], c + 1] for c in cands])  # by candidate
    size = used.shape[1]
    penalty = np.array([0.0] + [1.0] * (size - 1))  # not on the intercept
    sums = summed_over_partitions(data.mapInArrow(_curvature(start), _BLOB)).reshape(folds, width + 1, width)
    w = start[:, used]
    g = c_penalty * sums[:, 0][:, used] + penalty * w
    hessian = c_penalty * sums[:, 1:][:, used[:, :, None], used[:, None, :]] + np.diag(penalty)
    inverse = np.linalg.pinv(hessian, hermitian=True)
    step = -np.einsum("fcij,fcj->fci", inverse, g)
    for _ in range(max_passes):
        full = np.zeros((folds, width, len(cands)))
        full[:, used.T, np.arange(len(cands))] = np.swapaxes(w + step, 1, 2)
        sums = summed_over_partitions(data.mapInArrow(_gradients(full), _BLOB)).reshape(folds, width + 2, len(cands))
        after = c_penalty * np.swapaxes(sums[:, used.T, np.arange(len(cands))], 1, 2) + penalty * (w + step)
        # the loss is convex: a slope as steep as before, but upwards, means that the step went too far
        far = (after * step).sum(-1) > 0.9 * np.abs((g * step).sum(-1))
        far &= np.abs(step).max(-1) >= tol
        change = after - g
        along = (step * change).sum(-1)
        better = ~far & (along > 0)
        scale = np.where(better, 1.0 / np.where(better, along, 1.0), 0.0)[..., None, None]
        turned = np.einsum("fcij,fcj->fci", inverse, change)
        outer = turned[..., :, None] * step[..., None, :]
        bend = 1.0 + scale[..., 0] * (change * turned).sum(-1, keepdims=True)
        inverse = inverse + scale * (bend[..., None] * step[..., :, None] * step[..., None, :] - outer - np.swapaxes(outer, -1, -2))
        w = np.where(far[..., None], w, w + step)
        g = np.where(far[..., None], g, after)
        step = np.where(far[..., None], step / 2, -np.einsum("fcij,fcj->fci", inverse, g))
        if np.abs(step).max() < tol:
            return full, sums[:, width], sums[:, width + 1]
    raise RuntimeError(f"logistic fits of step {len(chosen) + 1} did not converge in {max_passes} passes")


def forward_select(
    matrix: DataFrame, candidates: list[str], c_penalty: float = 1.0, folds: int = 5, seed: int = 42,
    max_passes: int = 100, tol: float = 1e-8,
) -> DataFrame:
    """(step, feature): features in the order they were chosen, half the candidates (rounded down).

    Fits that are not finished after `max_passes` passes are an error.
    """
    return forward_select_of_vectors(to_vectors(matrix, sorted(candidates)), candidates, c_penalty, folds, seed, max_passes, tol)


def forward_select_of_vectors(
    vec: DataFrame, candidates: list[str], c_penalty: float = 1.0, folds: int = 5, seed: int = 42,
    max_passes: int = 100, tol: float = 1e-8,
) -> DataFrame:
    """`forward_select` of vectors over the sorted candidates."""
    spark = vec.sparkSession
    names = sorted(candidates)
    target = len(names) // 2
    schema = "step int, feature string"
    if target == 0:
        return spark.createDataFrame([], schema)
    prepared = vec.select(
        F.pmod(F.xxhash64(F.col("encounter"), F.lit(seed + 1)), F.lit(folds)).cast("int").alias("fold"),
        F.col("label").cast("double").alias("label"),
        vector_to_array("features").alias("x"),
    )
    data = write_table(prepared.repartition(math.ceil(max(vec.count(), 1) / _FILE_ROWS)), run_dir(spark, "forward"))
    chosen: list[int] = []
    weights = np.zeros((folds, len(names) + 1))
    while len(chosen) < target:
        cands = [i for i in range(len(names)) if i not in chosen]
        fitted, right, rows = _fit_and_score(data, chosen, cands, weights, c_penalty, max_passes, tol)
        with np.errstate(invalid="ignore", divide="ignore"):
            best = int(np.nanargmax(np.nanmean(right / rows, axis=0)))
        chosen.append(cands[best])
        weights = fitted[:, :, best]
    return spark.createDataFrame([(i + 1, names[c]) for i, c in enumerate(chosen)], schema)
