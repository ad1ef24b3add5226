"""Whiten embeddings: project them on their principal components, each with variance 1.

The covariance of the different vectors is summed up on the executors; only this
matrix, one number per pair of dimensions, reaches the machine that starts the
job.  There it is taken apart by spectral divide and conquer: the polar factor of
the covariance less a shift is +1 on the components above the shift and -1 on
those below, so it gives a projector on either side.  Both sides are smaller
problems of the same kind, down to single components.  The polar factor comes from
the dynamically weighted Halley iteration, which needs at most six or seven
QR decompositions whatever the matrix.  The components, a small matrix again, go
out to all tasks.

Entries are put on an integer grid first (GRID steps a unit), so that sums over
any number of rows are exact and the same however they are distributed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.sources.files import run_dir, write_table

COMPONENTS = 16
GRID = 64
OFFSET = 1_000_000
#: Entries of this size or more count as not finite; sums of up to 2 ** 33 smaller ones are exact.
ENTRY_LIMIT = 2.0**24

_EPS = np.finfo(float).eps


# --- spectral divide and conquer ---------------------------------------------------------------


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix: its eigenvectors with the signs of its eigenvalues."""
    n = len(a)
    x = a / np.linalg.norm(a)
    low = _EPS  # lower bound of the singular values of x
    while True:
        d = np.cbrt(4 * (1 - low**2) / low**4)
        u = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d)))
        v = (u - 1) ** 2 / 4
        w = u + v - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(w) * x, np.eye(n)]))
        nearer = v / w * x + (u - v / w) / np.sqrt(w) * q[:n] @ q[n:].T
        nearer = (nearer + nearer.T) / 2
        low = min(1.0, low * (u + v * low**2) / (1 + w * low**2))
        done = low > 1 - 10 * _EPS and np.linalg.norm(nearer - x) <= np.cbrt(_EPS)
        x = nearer
        if done:
            return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces of `a` above and below a shift; None if all eigenvalues are equal."""
    n, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    rng = np.random.default_rng(n)
    # there are eigenvalues on both sides of the mean; the median halves the work if it parts them too
    for shift in [np.median(np.diag(a)), mean, *(mean + spread * rng.uniform(-0.2, 0.2, 20))]:
        moved = a - shift * np.eye(n)
        if not moved.any():
            continue
        sign = polar_factor(moved)
        above = round((n + np.trace(sign)) / 2)
        if 0 < above < n and np.linalg.norm(sign @ sign - np.eye(n)) < 1e-10 * n:
            upper, _ = np.linalg.qr((sign + np.eye(n)) / 2 @ rng.normal(size=(n, above)))
            # the rest of an orthonormal basis spans the other side
            basis, _ = np.linalg.qr(np.hstack([upper, (np.eye(n) - sign) / 2 @ rng.normal(size=(n, n - above))]))
            return basis[:, :above], basis[:, above:]
    return None


def principal_components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    scale = np.linalg.norm(a)
    values: list[float] = []
    vectors: list[np.ndarray] = []
    rest = [(a, np.eye(len(a)))]  # parts of the spectrum, the highest last
    while rest and len(values) < count:
        part, basis = rest.pop()
        n = len(part)
        off = part - np.diag(np.diag(part))
        cut = _halves(part) if np.linalg.norm(off) > n * _EPS * scale else None
        if cut is None:
            order = np.argsort(-np.diag(part), kind="stable")
            values.extend(np.diag(part)[order])
            vectors.extend(basis[:, order].T)
            continue
        for side in reversed(cut):
            inner = side.T @ part @ side
            rest.append(((inner + inner.T) / 2, basis @ side))
    return np.array(values[:count]), np.array(vectors[:count]).reshape(-1, len(a)).T


# --- sums over the table -----------------------------------------------------------------------


def _on_grid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable rows with their vector as 64-bit grid numbers."""
    for batch in batches:
        batch = batch.filter(pc.greater(pc.list_value_length(batch.column("embedding")), 0))
        vectors = batch.column("embedding")
        ends = np.cumsum(vectors.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # null becomes NaN
        starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
        usable = np.abs(values) < ENTRY_LIMIT
        kept = np.flatnonzero(np.logical_and.reduceat(usable, starts)) if len(ends) else ends
        grid = np.floor(GRID * np.where(usable, values, 0)).astype(np.int64) + OFFSET
        packed = [grid[starts[i] : ends[i]].tobytes() for i in kept]
        yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(kept)), pa.array(packed, pa.binary())], ["vec_id", "x"])


def _numbers(packed: pa.Array, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.int64).reshape(-1, dims)


def _apart(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """n * x - sums, exact: as Python integers where 64 bits might not do."""
    return (n * x if n * int(np.abs(x).max(initial=0)) < 2**62 else n * x.astype(object)) - sums


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """x less the mean of all vectors."""
    return (_apart(x, n, sums) / n).astype(np.float64)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Sum of squares of n * x - sums for each row; null where it exceeds 64 bits."""
    apart = _apart(x, n, sums)
    if apart.shape[1] * int(np.abs(apart).max(initial=0)) ** 2 < 2**63:
        return pa.array((apart * apart).sum(axis=1))
    squares = (apart.astype(object) ** 2).sum(axis=1)
    return pa.array([int(s) if s < 2**63 else None for s in squares], pa.int64())


def _sums(distinct: DataFrame, dims: int) -> np.ndarray:
    """Exact sum of every dimension."""

    def add(batches):
        total = np.zeros(dims, np.int64)
        for batch in batches:
            total += _numbers(batch.column("x"), dims).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dims)), pa.array(total)], ["i", "s"])

    rows = distinct.mapInArrow(add, "i long, s long").groupBy("i").agg(F.sum("s").alias("s")).toArrow()
    out = np.zeros(dims, np.int64)
    out[rows.column("i").to_numpy()] = rows.column("s").to_numpy()
    return out


def _covariance(distinct: DataFrame, n: int, sums: np.ndarray, onto: np.ndarray | None = None) -> np.ndarray:
    """Covariance (divisor n) of the vectors, or of their projections on the columns of `onto`."""
    dims, width = len(sums), len(sums) if onto is None else onto.shape[1]

    def multiply(batches):
        total = np.zeros((width, width))
        for batch in batches:
            centred = _centred(_numbers(batch.column("x"), dims), n, sums)
            if onto is not None:
                centred = centred @ onto
            total += centred.T @ centred
        part = np.full(width, TaskContext.get().partitionId())
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(width)), pa.array(part), pa.array(list(total), pa.list_(pa.float64()))], ["i", "part", "row"]
        )

    def add(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")  # the same sum in every run
        row = table.column("row").combine_chunks().flatten().to_numpy().reshape(-1, width).sum(axis=0)
        return pa.table({"i": table.column("i")[:1], "row": pa.array([row], pa.list_(pa.float64()))})

    partial = distinct.select("x").mapInArrow(multiply, "i long, part long, row array<double>")
    rows = partial.groupBy("i").applyInArrow(add, "i long, row array<double>").toArrow().sort_by("i")
    return rows.column("row").combine_chunks().flatten().to_numpy().reshape(width, width) / n


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Rows of `vectors` (vec_id, embedding), one per component: vec_id, component, n, deviation, whitened, explained, identity_error.

    Each entry c becomes the grid number floor(64 c) + 1,000,000.  The components are
    those of the `n` different vectors, numbered from 1 by falling variance.
    `whitened` is the vector's place along the component, in standard deviations,
    `explained` the component's share of the whole variance, and `deviation` the
    squared distance from the mean times n squared (null beyond 64 bits).
    `identity_error` is measured: the largest entry by which the covariance of
    `whitened` differs from the identity.

    Rows go if the vector is null, empty or has entries that are null, not finite or
    beyond 2 ** 24, or if it has another length than most different vectors (of
    equally frequent lengths, the longest stays).  Components without variance are
    left out, so vectors that are all equal give no rows.  Repeated rows come back
    repeatedly but weigh once; other columns are ignored.
    """
    folder = run_dir(vectors.sparkSession, "whitening")
    key = vectors.schema["vec_id"].dataType.simpleString()
    grid = vectors.select("vec_id", "embedding").mapInArrow(_on_grid, f"vec_id {key}, x binary")
    distinct = write_table(grid.select("x").distinct(), f"{folder}/distinct")
    schema = f"vec_id {key}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    length = F.octet_length("x")
    most = distinct.groupBy(length.alias("bytes")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("bytes")).first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size, n = most
    dims = size // 8
    distinct = distinct.where(length == size)
    sums = _sums(distinct, dims)
    covariance = _covariance(distinct, n, sums)
    variances, directions = principal_components(covariance, components)
    seen = variances > len(covariance) * _EPS * np.trace(covariance)
    if not seen.any():
        return vectors.sparkSession.createDataFrame([], schema)
    variances, directions = variances[seen], directions[:, seen]
    scaled = directions / np.sqrt(variances)
    error = float(np.abs(_covariance(distinct, n, sums, scaled) - np.eye(len(variances))).max())
    explained = variances / np.trace(covariance)

    def project(batches):
        count = len(variances)
        for batch in batches:
            x = _numbers(batch.column("x"), dims)
            repeat = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(repeat)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(repeat), n)),
                    _deviations(x, n, sums).take(pa.array(repeat)),
                    pa.array((_centred(x, n, sums) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(repeat), error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return grid.where(length == size).mapInArrow(project, schema)
