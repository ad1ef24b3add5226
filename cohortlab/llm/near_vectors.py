"""Group embeddings of one label whose cosine similarity is 0.98 or more.

An inverted multi-index finds the candidates.  Each vector is cut into halves,
and each half has a codebook of its own; the pairs of codewords are the cells of
a grid that is far finer than either codebook.  A vector lives in the cell of its
two nearest codewords and also visits the next nearest cells, in the order of
their distance, until a partner at the least similarity has been met with a
probability of at least RECALL.  All pairs that meet are verified exactly, so no
link is wrong.

The codebooks and the visiting distance are fitted on at most FIT_ROWS vectors;
all vectors are indexed and compared.  Equal vectors are merged beforehand and
count as often as they stand in the table.  A cell with more than BLOCK_ROWS
vectors is cut into blocks, and each pair of blocks is a task of its own.  Tasks
return counts of links and the links of a spanning forest, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm.meetings import meetings
from cohortlab.llm.set_join import _joined_labels, components
from cohortlab.sources.files import run_dir, write_table

COSINE = 0.98
#: Least share of the pairs at similarity COSINE that meet in a cell.
RECALL = 0.99
#: Vectors that the codebooks and the visiting distance are fitted on, at most.
FIT_ROWS = 20_000
#: Vectors of the largest label that a cell of the grid should hold.
CELL_ROWS = 1_000
#: Codewords of a half, at most.
CODEWORDS = 256
#: Vectors of a cell that one task compares with each other or with as many others.
BLOCK_ROWS = 4_096

_TILE = 1_024


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Float lists as rows of a matrix in double precision, short ones filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; the largest entry is taken out first, so that squares stay in range."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _excess(half: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each codeword beyond that to its nearest one."""
    far = (codebook * codebook).sum(axis=1) - 2 * half @ codebook.T
    return far - far.min(axis=1, keepdims=True)


def _codebook(half: np.ndarray, words: int, rng: np.random.Generator) -> np.ndarray:
    """Means of `words` clusters of the rows (Lloyd's method)."""
    book = half[rng.choice(len(half), words, replace=False)]
    for _ in range(10):
        nearest = _excess(half, book).argmin(axis=1)
        sums = np.zeros_like(book)
        np.add.at(sums, nearest, half)
        sizes = np.bincount(nearest, minlength=words)
        book = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], book)
    return book


class MultiIndex:
    """Codebooks of the two vector halves and the distance up to which cells are visited."""

    def __init__(self, sample: np.ndarray, words: int, cosine: float = COSINE, recall: float = RECALL):
        rng = np.random.default_rng(1)
        self.cut = (sample.shape[1] + 1) // 2
        words = min(words, len(sample))
        self.books = [_codebook(half, words, rng) for half in self._halves(sample)]
        self.words = words
        # partners at the least similarity, in random directions: how far from home do they live?
        aside = rng.normal(size=sample.shape)
        aside -= (aside * sample).sum(axis=1, keepdims=True) * sample
        length = np.sqrt((aside * aside).sum(axis=1, keepdims=True))
        partners = cosine * sample + np.sqrt(1 - cosine**2) * aside / np.where(length > 0, length, 1)
        way = np.zeros(len(sample))
        for half, other, book in zip(self._halves(sample), self._halves(partners), self.books):
            way += _excess(half, book)[np.arange(len(sample)), _excess(other, book).argmin(axis=1)]
        self.reach = float(np.quantile(way, recall))

    def _halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return rows[:, : self.cut], rows[:, self.cut :]

    def visits(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Row numbers and cells, by rank of the two codewords: the home cells first, then those within reach."""
        first, second = [_excess(half, book) for half, book in zip(self._halves(rows), self.books)]
        order_a, order_b = first.argsort(axis=1, kind="stable"), second.argsort(axis=1, kind="stable")
        first, second = np.take_along_axis(first, order_a, 1), np.take_along_axis(second, order_b, 1)
        for a in range(self.words):
            if not (first[:, a] <= self.reach).any():
                return
            for b in range(self.words):
                near = np.flatnonzero(first[:, a] + second[:, b] <= self.reach)
                if not len(near):
                    break
                yield near, order_a[near, a] * self.words + order_b[near, b]


def _entries(batches: Iterator[pa.RecordBatch], index: MultiIndex, width: int) -> Iterator[pa.RecordBatch]:
    """Each vector once in its home cell and once in each visited cell of a higher number.

    Of two cells whose vectors might be partners, only those of the lower one visit
    the other, so no pair meets twice.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        visits = list(index.visits(unit_rows(matrix(batch.column("vector"), width))))
        home = visits[0][1]
        rows, cells = np.concatenate([v[0] for v in visits]), np.concatenate([v[1] for v in visits])
        kept = cells >= home[rows]
        rows, cells = rows[kept], cells[kept]
        taken = batch.take(pa.array(rows))
        yield pa.RecordBatch.from_arrays(
            [*taken.columns, pa.array(cells.astype(np.int64)), pa.array(cells == home[rows])],
            [*taken.schema.names, "cell", "at_home"],
        )


def _compare(entries: pa.Table, width: int, cosine: float) -> pa.Table:
    """Links among the vectors of one block, or between two blocks, of one cell.

    One row per linked vector: how many rows of the table it was linked with, and a
    vector of its component.
    """
    vectors = unit_rows(matrix(entries.column("vector").combine_chunks(), width))
    ids, copies = entries.column("same").to_numpy(), entries.column("copies").to_numpy()
    at_home = entries.column("at_home").to_numpy()
    second = entries.column("second").to_numpy()
    within = not second.any()
    left = np.arange(len(ids)) if within else np.flatnonzero(~second)
    right = left if within else np.flatnonzero(second)
    links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for start in range(0, len(left), _TILE):
        rows = left[start : start + _TILE]
        near = vectors[rows] @ vectors[right].T >= cosine
        near &= at_home[rows][:, None] | at_home[right]
        if within:
            near &= np.arange(start, start + len(rows))[:, None] < np.arange(len(right))
        links[rows] += near @ copies[right]
        links[right] += copies[rows] @ near
        a, b = np.nonzero(near)
        label = _joined_labels(label, rows[a], right[b])
    found = np.flatnonzero(links)
    return pa.table({"same": ids[found], "links": links[found], "near": ids[label[found]]})


def _usable(vector: Column) -> Column:
    """True for vectors with a direction: finite entries only, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _links(distinct: DataFrame, cosine: float, recall: float, block_rows: int) -> DataFrame:
    """Rows (same, links, near) of the tasks that compare the different vectors; see `_compare`."""
    spark = distinct.sparkSession
    sizes = distinct.groupBy("label").agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"))
    total, largest, width = sizes.agg(F.sum("n"), F.max("n"), F.max("width")).first()
    if not total:
        return spark.createDataFrame([], "same long, links long, near long")
    share = int(min(1.0, FIT_ROWS / total) * 1_000_000)
    fit = distinct.where(F.pmod(F.xxhash64("same"), F.lit(1_000_000)) <= share).select("vector").limit(FIT_ROWS).toArrow()
    if not fit.num_rows:
        fit = distinct.select("vector").limit(1).toArrow()
    words = min(CODEWORDS, int(np.ceil(np.sqrt(largest / CELL_ROWS))))
    index = MultiIndex(unit_rows(matrix(fit.column("vector").combine_chunks(), width)), words, cosine, recall)

    schema = T.StructType([*distinct.schema.fields, T.StructField("cell", T.LongType()), T.StructField("at_home", T.BooleanType())])
    entries = distinct.mapInArrow(lambda batches: _entries(batches, index, width), schema)
    cell = ["label", "length", "cell"]
    entries = entries.withColumn("length", F.size("vector"))
    placed = meetings(entries, cell, "same", block_rows)
    return placed.groupBy(*cell, "a", "b").applyInArrow(
        lambda table: _compare(table, width, cosine), "same long, links long, near long"
    )


def group_near_vectors(
    vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """One row per row of `vectors` (vec_id, embedding, label): vec_id, n_links, component_id, kept.

    Rows are linked if their labels are equal and the cosine of their vectors is
    `cosine` or more; `n_links` counts the other rows linked directly,
    `component_id` is the least vec_id that links reach, and `kept` tells whether
    the row has that id.  Rows are linked with nothing if the label or the vector is
    null, or if the vector is empty, all zero or has null or non-finite entries;
    neither are vectors of different length.  Rows with the same vec_id count as
    different rows; a null vec_id names a group only if it has no other, and such
    rows are kept if they are linked with nothing.  Other columns are ignored.
    """
    folder = run_dir(vectors.sparkSession, "near-vectors")
    usable = F.col("label").isNotNull() & _usable(F.col("embedding"))
    rows = vectors.select("vec_id", "label", "embedding").withColumn(
        "same", F.when(usable, F.xxhash64("label", F.size("embedding"), "embedding"))
    )
    classes = (
        rows.where(F.col("same").isNotNull())
        .groupBy("same", "label", F.col("embedding").alias("vector"))
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    )
    classes = write_table(classes, f"{folder}/distinct")
    links = write_table(
        _links(classes.select("same", "label", "vector", "copies"), cosine, recall, block_rows), f"{folder}/compared"
    )
    groups = components(links.where(F.col("same") != F.col("near")).select(F.col("same").alias("a"), F.col("near").alias("b")), folder)
    found = (
        classes.select("same", "copies", "least")
        .join(links.groupBy("same").agg(F.sum("links").alias("links")), "same", "left")
        .join(groups.withColumnRenamed("node", "same"), "same", "left")
        .withColumn("component", F.coalesce("component", "same"))
    )
    firsts = found.groupBy("component").agg(F.min("least").alias("component_id"))
    answers = found.join(firsts, "component").select(
        "same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "same").join(answers, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.coalesce("n_links", F.lit(0)) == 0).alias("kept"),
    )
