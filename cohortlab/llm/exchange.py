"""Ask, from inside blocks of documents, what the rest of the corpus holds.

Duplicate detection has to compare each window of each text with all others.
Sending every window with its place through a shuffle costs several times the
corpus.  Here documents are packed into blocks, compressed and written once.  A
block asks its questions with one key for each distinct window, so a passage
that a third of all documents share costs one record a block, not one a
document.  Keys meet their equals in the part of the key space that they belong
to, and each block gets back one bit a key, in the order in which it asked.

An operator is a function of a block and of `ask`, written as if answers came at
once: `ask(name, keys, ...)` returns them, or ends the function when they are
not known yet; then the questions are collected from all blocks, answered and
written, and the function runs again with the answers.  It has to be
deterministic.  Every step reads written tables only, so a lost executor costs
its tasks and nothing more.  The blocks are bucketed by their number: they are
shuffled once, when they are written, and answers then travel to them.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortlab.sources.files import run_dir, write_table

BLOCK_BYTES = 4 << 20
#: Parts of the key space for each shuffle partition; a part has to fit into a task's memory.
PARTS_PER_PARTITION = 4

_SENT = "part long, block long, size long, keys binary, orders binary, again binary, lengths binary, text binary"
_ANSWERS = "block long, name string, part long, bits binary"


class Block(NamedTuple):
    """Documents of a block in order of id: its number, all columns, ids, ids as numbers (null is the least) and texts."""

    number: int
    rows: pa.Table
    ids: pa.Array
    order: np.ndarray
    texts: pa.Array


class Asked(Exception):
    """Questions of a block that have no answers yet."""

    def __init__(self, keys: np.ndarray, columns: dict[str, np.ndarray], text: tuple[np.ndarray, np.ndarray] | None):
        super().__init__("asked")
        self.keys, self.columns, self.text = keys, columns, text


Work = Callable[[Block, Callable], pa.RecordBatch]


def pack(docs: DataFrame, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Write the rows of `docs` as compressed blocks to `path`, bucketed by block; columns: block, data."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made, waiting, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            start = 0
            lengths = np.cumsum(np.diff(_offsets(batch.column("text"))))
            while start < batch.num_rows:
                done = lengths[start - 1] if start else 0
                stop = min(int(np.searchsorted(lengths, done + block_bytes - size)) + 1, batch.num_rows)
                waiting.append(batch.slice(start, stop - start))
                size += int(lengths[stop - 1] - done)
                start = stop
                if size >= block_bytes:
                    yield _packed(waiting, (task << 32) + made)
                    made, waiting, size = made + 1, [], 0
        if waiting:
            yield _packed(waiting, (task << 32) + made)

    return _write_bucketed(docs.mapInArrow(blocks, "block long, data binary"), "block", path)


def _write_bucketed(df: DataFrame, key: str, path: str) -> DataFrame:
    """Write `df` to `path` so that grouping by `key` needs no shuffle, and return it read back.

    Only tables of the catalog can have buckets.  The entry goes as soon as the
    table is resolved; the files are the run folder's.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = os.path.basename(os.path.dirname(path)).replace("-", "_")
    df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", path).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def _offsets(texts: pa.Array) -> np.ndarray:
    flat = texts.cast(pa.large_binary())
    return np.frombuffer(flat.buffers()[1], np.int64)[flat.offset : flat.offset + len(flat) + 1]


def _packed(batches: list[pa.RecordBatch], block: int) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches).combine_chunks()
    table = table.take(pc.sort_indices(table, [("doc_id", "ascending")], null_placement="at_start"))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    data = pa.array([sink.getvalue().to_pybytes()], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), data], ["block", "data"])


def _unpacked(number: int, data: bytes) -> Block:
    table = pa.ipc.open_stream(data).read_all().combine_chunks()
    ids = table.column("doc_id").combine_chunks()
    least = pa.scalar(-(1 << 63), pa.int64())
    order = pc.fill_null(ids.cast(pa.int64()), least).to_numpy(zero_copy_only=False)
    return Block(number, table, ids, order, table.column("text").combine_chunks())


def _parts(keys: np.ndarray, parts: int) -> np.ndarray:
    """Part of each key: equal ranges of the key space, so sorted keys have sorted parts."""
    return ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)


def solve(
    docs: DataFrame,
    work: Work,
    questions: dict[str, Callable[[pa.Table], list[np.ndarray]]],
    schema: str,
    name: str,
) -> DataFrame:
    """Pack `docs` and run `work` on all blocks, as `solve_blocks` does."""
    folder = run_dir(docs.sparkSession, name)
    return solve_blocks(pack(docs, f"{folder}/blocks"), work, questions, schema, folder)


def solve_blocks(
    blocks: DataFrame,
    work: Work,
    questions: dict[str, Callable[[pa.Table], list[np.ndarray]]],
    schema: str,
    folder: str,
) -> DataFrame:
    """Run `work` on packed blocks; `questions` gives, in order, what answers each question.

    `work(block, ask)` returns a record batch of `schema`.  An answering function
    gets all records of one part and returns the bits for each.
    """
    spark = blocks.sparkSession
    parts = PARTS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    answers = None
    for i, (question, answer) in enumerate(questions.items()):
        sent = _on_blocks(blocks, answers, _asking(work, parts), _SENT)
        got = sent.groupBy("part").applyInArrow(_answering(question, answer), _ANSWERS)
        written = write_table(got, f"{folder}/answers-{i}")
        answers = written if answers is None else answers.unionByName(written)
    return _on_blocks(blocks, answers, _finishing(work, parts), schema)


def rows_at(blocks: DataFrame, places: DataFrame, schema: StructType) -> DataFrame:
    """The packed rows that stand at `places` (block, place); `schema` is that of the packed table."""

    def run(number: int, data: bytes, wanted: pa.Table) -> pa.RecordBatch:
        rows = _unpacked(number, data).rows.take(np.sort(wanted.column("place").to_numpy()))
        return pa.RecordBatch.from_arrays([c.combine_chunks() for c in rows.columns], rows.schema.names)

    return _on_blocks(blocks, places, run, schema)


def _on_blocks(blocks: DataFrame, answers: DataFrame | None, run: Callable, schema: str | StructType) -> DataFrame:
    """Apply `run(data, answers)` to each block with the answers that it got."""
    if answers is None:

        def alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, data in zip(batch.column("block"), batch.column("data")):
                    yield run(block.as_py(), data.as_py(), None)

        return blocks.mapInArrow(alone, schema)

    def together(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.Table.from_batches([run(left.column("block")[0].as_py(), left.column("data")[0].as_py(), right)])

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(together, schema)


def _asker(answers: pa.Table | None, parts: int) -> Callable:
    known: dict[str, dict[int, bytes]] = {}
    for row in answers.to_pylist() if answers is not None else []:
        known.setdefault(row["name"], {})[row["part"]] = row["bits"]

    def ask(name: str, keys: np.ndarray, sizes: np.ndarray | None = None, text=None, **columns) -> np.ndarray:
        """A bit for each of `keys` (ascending), or as many as `sizes` says.

        columns: `again` (the block has the key more than once), `orders` (where it
        has it first); `text`: offsets and bytes that go along.
        """
        if not len(keys):
            return np.zeros(0, bool)
        if name not in known:
            raise Asked(keys, columns, text)
        part = _parts(keys, parts).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        counts = np.add.reduceat(np.ones(len(keys), np.int64) if sizes is None else sizes, starts)
        bits = [np.unpackbits(np.frombuffer(known[name][int(p)], np.uint8), count=int(n)) for p, n in zip(part[starts], counts)]
        return np.concatenate(bits).astype(bool)

    return ask


def _asking(work: Work, parts: int) -> Callable:
    schema = pa.schema([(n, pa.int64() if i < 3 else pa.binary()) for i, n in enumerate(_names(_SENT))])

    def run(block: int, data: bytes, answers: pa.Table | None) -> pa.RecordBatch:
        try:
            work(_unpacked(block, data), _asker(answers, parts))
        except Asked as asked:
            part = _parts(asked.keys, parts).astype(np.int64)
            edges = [*np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])), len(part)]
            return pa.RecordBatch.from_pylist([_record(asked, part, block, a, b) for a, b in zip(edges, edges[1:])], schema)
        return pa.RecordBatch.from_pylist([], schema)  # this block has nothing to ask

    return run


def _record(asked: Asked, part: np.ndarray, block: int, a: int, b: int) -> dict:
    out = {"part": int(part[a]), "block": block, "size": int(b - a), "keys": None, "orders": None, "again": None}
    # Without orders only repetition is asked; there the lower half of a key, within its part, tells enough.
    whole = "orders" in asked.columns or asked.text is not None
    out["keys"] = (asked.keys[a:b] if whole else asked.keys[a:b].astype(np.uint32)).tobytes()
    if "orders" in asked.columns:
        out["orders"] = asked.columns["orders"][a:b].tobytes()
    if "again" in asked.columns:
        out["again"] = np.packbits(asked.columns["again"][a:b]).tobytes()
    if asked.text is not None:
        offsets, data = asked.text
        own = offsets[a : b + 1]
        out["lengths"] = np.diff(own).astype(np.int32).tobytes()
        out["text"] = pa.compress(data[own[0] : own[-1]], codec="zstd", asbytes=True)
    return out


def _answering(name: str, answer: Callable) -> Callable:
    def run(sent: pa.Table) -> pa.Table:
        bits = [np.packbits(b).tobytes() for b in answer(sent)]
        n = sent.num_rows
        columns = [sent.column("block"), pa.array([name] * n, pa.string()), sent.column("part"), pa.array(bits, pa.binary())]
        return pa.Table.from_arrays(columns, _names(_ANSWERS))

    return run


def _finishing(work: Work, parts: int) -> Callable:
    return lambda block, data, answers: work(_unpacked(block, data), _asker(answers, parts))


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(",")]


def joined_column(sent: pa.Table, name: str, dtype) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_py(), dtype) for x in sent.column(name)])


def split_rows(sent: pa.Table, values: np.ndarray) -> list[np.ndarray]:
    return np.split(values, np.cumsum(sent.column("size").to_numpy())[:-1])


def seen_again(sent: pa.Table) -> np.ndarray:
    """For each key, whether its block alone has it more than once."""
    sizes = sent.column("size").to_pylist()
    bits = [np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=n) for x, n in zip(sent.column("again"), sizes)]
    return np.concatenate(bits).astype(bool)


def is_repeated(sent: pa.Table) -> list[np.ndarray]:
    """Whether a key stands in two places, in one block or in several."""
    keys = joined_column(sent, "keys", np.uint32)
    out = seen_again(sent)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return split_rows(sent, out)


def is_first(sent: pa.Table) -> list[np.ndarray]:
    """Whether the block has the first of all places of a key, by document id; of equal ids one block has."""
    keys, orders = joined_column(sent, "keys", np.uint64), joined_column(sent, "orders", np.int64)
    block = np.repeat(sent.column("block").to_numpy(), sent.column("size").to_numpy())
    by = np.lexsort((block, orders, keys))
    out = np.zeros(len(keys), bool)
    out[by[np.concatenate([[True], keys[by[1:]] != keys[by[:-1]]])]] = True
    return split_rows(sent, out)
