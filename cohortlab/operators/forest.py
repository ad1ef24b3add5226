"""Random forest for a yes/no label, each tree grown by a task of its own until its leaves are pure.

Trees need their rows again and again, down to the last two, so they are grown from a
bounded sample that every task can hold (`Settings.forest_rows`); up to that size it is
all rows.  Each tree draws its own rows from the sample, with repeats, and looks for
each split among about the square root of the number of features.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# executors need numpy and pyarrow but not this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TREE = "tree long, feature array<int>, threshold array<float>, left array<int>, share array<double>, importance array<double>"
_NAMES = ["feature", "threshold", "left", "share", "importance"]


def _best_split(x: np.ndarray, y: np.ndarray) -> tuple[float, int, np.float32] | None:
    """(decrease of the summed Gini impurity, column, threshold) of the best cut; None if all columns are constant."""
    n = len(y)
    order = np.argsort(x, axis=0, kind="stable")
    values = np.take_along_axis(x, order, 0)
    left = np.arange(1, n)[:, None]
    hits = np.cumsum(y[order], axis=0)
    left_hits, all_hits = hits[:-1], hits[-1]
    # 2 p (1 - p) summed over the rows of both sides
    impurity = 2 * (left_hits * (1 - left_hits / left) + (all_hits - left_hits) * (1 - (all_hits - left_hits) / (n - left)))
    impurity[~(values[1:] > values[:-1])] = np.inf
    at, column = np.unravel_index(impurity.argmin(), impurity.shape)
    if impurity[at, column] == np.inf:
        return None
    low, high = values[at, column], values[at + 1, column]
    middle = low / 2 + high / 2
    total = all_hits[0]
    return 2 * total * (1 - total / n) - impurity[at, column], column, middle if low <= middle < high else low


def grow(x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
    """Tree over the rows of `x`, as arrays by node: feature (-1 in a leaf), threshold, left child
    (the right one follows it) and share of label 1; and the impurity decrease by feature."""
    features = x.shape[1]
    drawn = max(1, round(np.sqrt(features)))
    nodes = [[-1, 0.0, -1, 0.0]]  # feature, threshold, left child, share
    importance = np.zeros(features)
    waiting = [(nodes[0], np.arange(len(y)))]
    while waiting:
        node, rows = waiting.pop()
        own = y[rows]
        node[3] = float(own.mean()) if len(own) else 0.0
        if node[3] in (0.0, 1.0):
            continue
        order = rng.permutation(features)
        for at in range(0, features, drawn):  # constant features don't count as drawn
            columns = order[at : at + drawn]
            split = _best_split(x[np.ix_(rows, columns)], own)
            if split:
                decrease, column, cut = split
                node[:3] = columns[column], cut, len(nodes)
                importance[columns[column]] += decrease
                goes_left = x[rows, columns[column]] <= cut
                for part in (rows[goes_left], rows[~goes_left]):
                    nodes.append([-1, 0.0, -1, 0.0])
                    waiting.append((nodes[-1], part))
                break
    feature, threshold, left, share = zip(*nodes)
    return (
        np.array(feature, np.int32), np.array(threshold, np.float32), np.array(left, np.int32), np.array(share),
        importance / (importance.sum() or 1),
    )


def _matrix(table: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    column = table.column("x")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(-1, width)


def _collected(table: DataFrame) -> pa.Table:
    """All rows of `table`, which reach Spark's driver compressed."""

    def packed(batches):
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(batch)
            yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["packed"])

    parts = table.mapInArrow(packed, "packed binary").toArrow().column("packed")
    if not len(parts):
        return table.limit(0).toArrow()
    return pa.concat_tables([pa.ipc.open_stream(part.as_buffer()).read_all() for part in parts])


class Forest:
    """Estimator: `fit(train)` takes (encounter, features vector, label) rows and returns a `ForestModel`.

    Without `scores`, the model has only the importances: the nodes of its trees, many times
    larger, stay on the executors.
    """

    def __init__(self, trees: int = 100, seed: int = 42, scores: bool = True):
        self.trees, self.seed, self.scores = trees, seed, scores

    def fit(self, train: DataFrame) -> ForestModel:
        """`train` is collected, so the caller bounds its size."""
        spark, seed = train.sparkSession, self.seed
        x = vector_to_array("features", "float32").alias("x")
        rows = _collected(train.select("encounter", x, F.col("label").cast("double").alias("label"))).sort_by("encounter")
        width = len(rows.column("x")[0]) if rows.num_rows else 1
        sample = spark.sparkContext.broadcast((_matrix(rows, width), rows.column("label").to_numpy()))

        def run(batches):
            x, y = sample.value
            for batch in batches:
                for tree in batch.column("id").to_pylist():
                    rng = np.random.default_rng([seed, tree])
                    own = rng.integers(0, len(y), len(y)) if len(y) else np.zeros(0, int)
                    arrays = grow(x[own], y[own], rng)
                    lists = [pa.array([a], pa.list_(pa.from_numpy_dtype(a.dtype))) for a in arrays]
                    yield pa.RecordBatch.from_arrays([pa.array([tree]), *lists], ["tree", *_NAMES])

        try:
            trees = spark.range(0, self.trees, 1, self.trees).mapInArrow(run, _TREE)
            grown = _collected(trees if self.scores else trees.select("tree", "importance"))
        finally:
            sample.unpersist()
        return ForestModel(grown.sort_by("tree"), width)


class ForestModel:
    def __init__(self, trees: pa.Table, width: int):
        self.trees, self.width = trees, width

    def importances(self) -> np.ndarray:
        """Mean impurity decrease of each feature, normalised to sum 1."""
        mean = np.mean(self.trees.column("importance").to_pylist(), axis=0)
        return mean / mean.sum() if mean.sum() else mean

    def score(self, data: DataFrame) -> DataFrame:
        """(encounter, label, score): mean over the trees of the share of label 1 in the row's leaf."""
        arrays = [[row.values.to_numpy() for row in self.trees.column(name)] for name in _NAMES[:4]]
        trees, width = data.sparkSession.sparkContext.broadcast(list(zip(*arrays))), self.width

        def run(batches):
            for batch in batches:
                x = _matrix(batch, width)
                total, every = np.zeros(len(x)), np.arange(len(x))
                for feature, threshold, left, share in trees.value:
                    node = np.zeros(len(x), np.int32)
                    while (inner := feature[node] >= 0).any():
                        at = node[inner]
                        node[inner] = left[at] + ~(x[every[inner], feature[at]] <= threshold[at])
                    total += share[node]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("encounter"), batch.column("label"), pa.array(total / len(trees.value))], ["encounter", "label", "score"]
                )

        x = vector_to_array("features", "float32").alias("x")
        return data.select("encounter", F.col("label").cast("int").alias("label"), x).mapInArrow(
            run, "encounter long, label int, score double"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per tree, replacing earlier output.

        Trees of many rows are large: they are broadcast, since all of them together don't fit into a task's description.
        """
        trees = spark.sparkContext.broadcast(self.trees)

        def run(batches):
            for batch in batches:
                for i in batch.column("id").to_pylist():
                    yield from trees.value.slice(i, 1).to_batches()

        n = self.trees.num_rows
        spark.range(0, n, 1, n).mapInArrow(run, _TREE).coalesce(8).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> ForestModel:
        trees = spark.read.parquet(path).toArrow().sort_by("tree")
        return ForestModel(trees, len(trees.column("importance")[0]))
