"""A feed-forward network for a yes/no label, trained where the rows are.

Rectified hidden units, dropout after the first hidden layer while training, one
sigmoid output, binary cross-entropy, and an L2 penalty on the hidden layers'
weights.

In each pass over the data every partition runs Adam on its own rows in small
batches, starting from the common weights; the weights and Adam's moments are then
averaged, weighted by rows.  This average is a table of one row, which the next pass
reads on the executors; only the weights after the last pass reach Spark's driver.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.sources.files import run_dir, write_table

# executors need numpy, pandas and pyarrow but not this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Layers = list[tuple[np.ndarray, np.ndarray]]


def layers_of(flat: np.ndarray, sizes: list[int]) -> Layers:
    """Views of the weights and biases of each layer in the flat parameter vector."""
    out, at = [], 0
    for a, b in zip(sizes, sizes[1:]):
        out.append((flat[at : at + a * b].reshape(a, b), flat[at + a * b : at + a * b + b]))
        at += a * b + b
    return out


def first_weights(sizes: list[int], seed: int) -> np.ndarray:
    """Uniform weights scaled to each layer's size, and biases of 0."""
    rng = np.random.default_rng(seed)
    flat = np.zeros(sum(a * b + b for a, b in zip(sizes, sizes[1:])), np.float32)
    for w, _ in layers_of(flat, sizes):
        bound = np.sqrt(6.0 / sum(w.shape))
        w[:] = rng.uniform(-bound, bound, w.shape)
    return flat


def outputs(layers: Layers, x: np.ndarray, kept: np.ndarray | None = None) -> list[np.ndarray]:
    """The input, each hidden layer's output and the log-odds; `kept` scales the first hidden layer's units."""
    out = [x]
    for i, (w, b) in enumerate(layers[:-1]):
        hidden = np.maximum(out[-1] @ w + b, 0)
        out.append(hidden * kept if i == 0 and kept is not None else hidden)
    w, b = layers[-1]
    return [*out, (out[-1] @ w + b)[:, 0]]


def loss(flat: np.ndarray, sizes: list[int], x: np.ndarray, y: np.ndarray, penalty: float, kept=None) -> float:
    layers = layers_of(flat, sizes)
    odds = outputs(layers, x, kept)[-1]
    return float(np.mean(np.logaddexp(0, odds) - y * odds) + penalty * sum(np.sum(w * w) for w, _ in layers[:-1]))


def gradient(flat: np.ndarray, sizes: list[int], x: np.ndarray, y: np.ndarray, penalty: float, kept=None) -> np.ndarray:
    """Gradient of `loss` by the flat parameters."""
    layers, out = layers_of(flat, sizes), np.zeros_like(flat)
    values, slopes = outputs(layers, x, kept), layers_of(out, sizes)
    back = ((1 / (1 + np.exp(-values[-1])) - y) / len(y))[:, None]
    for i in range(len(layers) - 1, -1, -1):
        slopes[i][0][:] = values[i].T @ back
        slopes[i][1][:] = back.sum(axis=0)
        if i < len(layers) - 1:
            slopes[i][0][:] += 2 * penalty * layers[i][0]
        if i:
            back = (back @ layers[i][0].T) * (values[i] > 0)
            if i == 1 and kept is not None:
                back = back * kept
    return out


def _without_traces(values: np.ndarray, scale: float) -> None:
    """Round off what is below the precision of `scale`: the penalty drives many gradients towards 0, and
    numbers too small for the normal format are many times slower to reckon with."""
    values += scale
    values -= scale


def _packed(batches):
    """One row of a partition's values and labels as bytes; none for an empty partition."""
    parts = [(b.column("x").flatten().to_numpy(), b.column("label").to_numpy(zero_copy_only=False)) for b in batches if b.num_rows]
    if parts:
        x, y = (np.nan_to_num(np.concatenate(arrays)).astype(np.float32) for arrays in zip(*parts))
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "x": [x.tobytes()], "y": [y.tobytes()]})


def _states(batches):
    return (np.frombuffer(state, np.float32) for batch in batches for state in batch.column("state").to_pylist())


def _summed(batches):
    """The sum of a partition's states; in double precision, so that their order doesn't matter."""
    total = sum(state.astype(np.float64) for state in _states(batches))
    if np.ndim(total):
        yield pa.RecordBatch.from_pydict({"state": [total.astype(np.float32).tobytes()]})


def _averaged(batches):
    """The sum of states that are weighted by rows, and end in the rows, over all rows."""
    for total in _states(_summed(batches)):
        yield pa.RecordBatch.from_pydict({"state": [(total[:-1] / total[-1]).tobytes()]})


class Network:
    """Estimator: `fit(train)` takes (features vector, label) rows and returns a `NetworkModel`."""

    def __init__(
        self, n_features: int, hidden: tuple[int, ...] = (100, 1000), epochs: int = 80, seed: int = 42,
        dropout: float = 0.3, penalty: float = 0.1, rate: float = 0.001, batch: int = 32,
    ):
        self.sizes = [n_features, *hidden, 1]
        self.epochs, self.seed, self.dropout, self.penalty, self.rate, self.batch = epochs, seed, dropout, penalty, rate, batch

    def _passes(self, epochs: range):
        """Function of packed rows, each with the common state: its state after the passes `epochs`, times its rows, and the rows."""
        sizes, seed, dropout, penalty, rate, batch = self.sizes, self.seed, self.dropout, self.penalty, self.rate, self.batch

        def trained(part: int, x: np.ndarray, y: np.ndarray, state: np.ndarray) -> np.ndarray:
            (flat, mean, square), steps = state[:-1].reshape(3, -1).copy(), float(state[-1])
            rows = len(y)
            for epoch in epochs:
                rng = np.random.default_rng([seed, epoch, part])
                order = rng.permutation(rows)
                for at in range(0, rows, batch):
                    some = order[at : at + batch]
                    kept = (rng.random((len(some), sizes[1])) >= dropout).astype(np.float32) / np.float32(1 - dropout)
                    g = gradient(flat, sizes, x[some], y[some], penalty, kept)
                    steps += 1
                    _without_traces(g, 1e-11)
                    mean += 0.1 * (g - mean)
                    square += 0.001 * (g * g - square)
                    _without_traces(mean, 1e-11)
                    _without_traces(square, 1e-30)
                    flat -= rate * (mean / (1 - 0.9**steps)) / (np.sqrt(square / (1 - 0.999**steps)) + 1e-7)
            return np.append(np.concatenate([flat, mean, square, [steps]]) * rows, rows).astype(np.float32)

        def run(batches):
            for rows in batches:
                for row in rows.to_pylist():
                    x, y, state = (np.frombuffer(row[name], np.float32) for name in ("x", "y", "state"))
                    after = trained(row["part"], x.reshape(len(y), -1), y, state)
                    yield pa.RecordBatch.from_pydict({"state": [after.tobytes()]})

        return run

    def fit(self, train: DataFrame) -> NetworkModel:
        spark, folder = train.sparkSession, run_dir(train.sparkSession, "network")
        flat = first_weights(self.sizes, self.seed)
        first = np.concatenate([flat, np.zeros(2 * len(flat) + 1, np.float32)])
        data = train.select(vector_to_array("features", "float32").alias("x"), F.col("label").cast("float").alias("label"))
        packed = data.mapInArrow(_packed, "part long, x binary, y binary").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            parts = packed.count()
            if not parts:
                return NetworkModel(self.sizes, flat)
            state = write_table(spark.createDataFrame([(first.tobytes(),)], "state binary").coalesce(1), f"{folder}/first")
            # a single partition has nothing to average with, so it goes through all passes at once
            at_once = self.epochs if parts == 1 else 1
            for epoch in range(0, self.epochs, at_once):
                passes = self._passes(range(epoch, epoch + at_once))
                # every task reads the state itself; a broadcast would collect it on Spark's driver
                after = packed.crossJoin(state.hint("shuffle_replicate_nl")).mapInArrow(passes, "state binary")
                sums = after.repartition(math.isqrt(parts)).mapInArrow(_summed, "state binary") if parts > 3 else after
                state = write_table(sums.repartition(1).mapInArrow(_averaged, "state binary"), f"{folder}/pass_{epoch}")
        finally:
            packed.unpersist()
        weights = state.select(F.substring("state", 1, flat.nbytes).alias("weights")).first()["weights"]
        return NetworkModel(self.sizes, np.frombuffer(weights, np.float32))


class NetworkModel:
    def __init__(self, sizes: list[int], weights: np.ndarray):
        self.sizes, self.weights = sizes, weights

    def score(self, data: DataFrame) -> DataFrame:
        """(encounter, label, score): the output probability of each row."""
        sizes, weights = self.sizes, self.weights

        def run(it):
            for pdf in it:
                x = np.nan_to_num(np.array(pdf["x"].tolist(), np.float32).reshape(len(pdf), sizes[0]))
                odds = outputs(layers_of(weights, sizes), x)[-1].astype(np.float64)
                yield pdf[["encounter", "label"]].assign(score=1 / (1 + np.exp(-odds)))

        rows = data.select("encounter", F.col("label").cast("int").alias("label"), vector_to_array("features").alias("x"))
        return rows.mapInPandas(run, "encounter long, label int, score double")

    def save(self, spark, path: str) -> None:
        """Write layer sizes and weights as one row of a parquet table, replacing earlier output."""
        row = [(self.sizes, self.weights.tolist())]
        spark.createDataFrame(row, "sizes array<int>, weights array<float>").write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark, path: str) -> NetworkModel:
        row = spark.read.parquet(path).first()
        return NetworkModel(list(row["sizes"]), np.array(row["weights"], np.float32))
