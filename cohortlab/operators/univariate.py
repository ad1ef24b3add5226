"""The univariate logistic filter over one row of feature values per encounter.

The same fits as `selection.univariate_logit`, but a pass multiplies whole columns of
values instead of grouping a row for each encounter and feature, and nothing is
written or kept between passes.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from cohortlab.operators.forward import summed_over_partitions
from cohortlab.operators.selection import LABEL, coefficients, newton

# executors need numpy and pyarrow but not this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _blob(out: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], ["blob"])


def _columns(batch: pa.RecordBatch, width: int, places: list[int], label: int) -> tuple[np.ndarray, np.ndarray]:
    """A batch's values at `places` and its labels as a column; NULL becomes NaN."""
    values = batch.column("values").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    return values[:, places], values[:, [label]]


def _checks(width: int, places: list[int], label: int):
    """Function of a partition's rows: by column, cells that are NULL, not 0, against beta -> +inf and against beta -> -inf."""

    def run(batches):
        out = np.zeros((4, len(places)))
        for batch in batches:
            x, y = _columns(batch, width, places, label)
            up, down = x > 0, x < 0
            out += [c.sum(axis=0) for c in (np.isnan(x), x != 0, up & (y == 0) | down & (y == 1), up & (y == 1) | down & (y == 0))]
        yield _blob(out)

    return run


def _sums(width: int, places: list[int], label: int, betas: np.ndarray):
    """Function of a partition's rows: by column, slope, curvature and log-likelihood of its cells at `betas`."""

    def run(batches):
        out = np.zeros((3, len(places)))
        for batch in batches:
            x, y = _columns(batch, width, places, label)
            t = x * betas
            small = np.exp(-np.abs(t))
            p = np.where(t >= 0, 1.0, small) / (1.0 + small)
            out[0] += np.nansum(x * (y - p), axis=0)
            out[1] += (x * x * p * (1.0 - p)).sum(axis=0)
            out[2] += np.nansum(np.where(x != 0, y * t - np.log1p(small) - np.maximum(t, 0.0), 0.0), axis=0)
        yield _blob(out)

    return run


def univariate_logit_of_rows(
    rows: DataFrame, names: list[str], p_threshold: float = 0.001, max_iter: int = 100, tol: float = 1e-10
) -> DataFrame:
    """`selection.univariate_logit` of the rows of `assemble.feature_rows`; `names` are the features in its order.

    A name that stands for several values of an encounter is one feature with all their cells.
    """
    spark = rows.sparkSession
    if LABEL not in names or rows.isEmpty():
        return coefficients(spark, {}, {}, {}, p_threshold)
    values, label = rows.select("values"), names.index(LABEL)

    def by_feature(kernel, wanted: set[str], *more) -> dict[str, np.ndarray]:
        places = [i for i, n in enumerate(names) if n in wanted]
        extra = [np.array([m[names[i]] for i in places]) for m in more]
        sums = summed_over_partitions(values.mapInArrow(kernel(len(names), places, label, *extra), "blob binary"))
        out: dict[str, np.ndarray] = {}
        for i, column in zip(places, sums.reshape(-1, len(places)).T):
            out[names[i]] = out.get(names[i], 0.0) + column
        return out

    features = set(names) - {LABEL}
    checks = by_feature(_checks, features) if features else {}
    status = {f: bool(null == 0 and min(rest) > 0) for f, (null, *rest) in checks.items()}
    beta, h_at = newton(
        [f for f, good in status.items() if good],
        lambda beta: [(f, *map(float, s)) for f, s in by_feature(_sums, set(beta), beta).items()], max_iter, tol,
    )
    return coefficients(spark, status, beta, h_at, p_threshold)
