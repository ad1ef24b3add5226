"""Group documents whose sets of 5-word shingles have a Jaccard similarity of 0.8 or more.

Shingles are first reduced to those that another set has too; a document with
fewer than 80 % of such shingles is like no other one and takes no further part.
The rest is joined by size:

* Small sets list all pairs out of a few of their least shingles (by hash).
  Two similar sets always have such a pair in common.
* Large sets, for which the pairs would be too many, are listed under single
  shingles, their least shared ones.  Sets close to the boundary are listed
  both ways, so that small sets also meet large ones.

The boundary is where the pairs of a set begin to outnumber its single shingles.
A list's sets are compared by one product of their incidence matrices, cut into
tiles; a list with more than LIST_SETS sets is cut into parts, which meet two by two
in tasks of their own.  Only the links of a spanning forest leave the task: a group of n
copies gives n - 1 rows.  Connected components of these links are the groups.

A large set is entered in at most 28 lists.  Up to 135 shingles that finds every
similar set.  Two larger sets of similarity 0.8 have none of their 28 least
shared shingles in common with a probability of at most 0.2 ** 28, which is half
the chance that two given shingles have the same 64-bit hash.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.exchange import PARTS_PER_PARTITION, Block, is_repeated, pack, rows_at, solve_blocks
from cohortlab.llm.repeated_passages import block_words
from cohortlab.llm.text_arrays import joined, mixed, window_hashes
from cohortlab.sources.files import run_dir, write_table

WORDS = 5
PERCENT = 80
LISTS = 28

#: Sets that a part of a list holds.  Longer lists are cut, and each two parts are a task.
LIST_SETS = 8_192

#: Sets and shingles in a tile of an incidence matrix.
_TILE = 2048
_COLUMNS = 4096


def _least_overlap(size: int) -> int:
    """Shingles that a set of `size` has in common with any similar set."""
    return -(-size * PERCENT // 100)


def _pairs_from(size: int) -> int:
    """Of how many least shingles a small set lists all pairs."""
    return size - _least_overlap(size) + 2


#: Largest set whose pairs are no more than its single lists would be.
SMALL = max(n for n in range(2, 200) if _pairs_from(n) * (_pairs_from(n) - 1) // 2 <= LISTS)


def _lists(shingles: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """Keys of the lists that a set (ascending hashes) is entered in; unshared shingles need no list."""
    size, keys = len(shingles), []
    if 2 <= size <= SMALL:
        few = range(min(_pairs_from(size), size))
        keys = [joined(shingles[a : a + 1], shingles[b : b + 1])[0] for a, b in combinations(few, 2) if shared[a] and shared[b]]
    if _least_overlap(SMALL + 1) <= size:
        keys.extend(shingles[shared][:LISTS])
    return np.array(keys, np.uint64)


def _sets(block: Block, ask) -> pa.RecordBatch:
    """One row per document: place, id, set size and set id; the first document of a set that can have links also has lists."""
    hashes, rows = block_words(block, lower=True)
    n = len(block.ids)
    first = np.searchsorted(rows, np.arange(n + 1))
    windows = window_hashes(hashes, WORDS)
    sets = []
    for a, b in zip(first, first[1:]):
        if b - a >= WORDS:
            sets.append(np.unique(windows[a : b - WORDS + 1]))
        elif b > a:
            whole = hashes[a : a + 1]
            for i in range(a + 1, b):
                whole = joined(whole, hashes[i : i + 1])
            sets.append(whole)
        else:
            sets.append(hashes[:0])
    ids = np.array([mixed(s + np.uint64(len(s))).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
    sizes = np.array([len(s) for s in sets], np.int64)
    _, kept = np.unique(ids, return_index=True)
    everything = np.concatenate([sets[i] for i in kept])
    keys, which, counts = np.unique(everything, return_inverse=True, return_counts=True)
    shared = ask("shingles", keys, again=counts > 1)[which] if len(keys) else np.zeros(0, bool)
    lists: list[np.ndarray | None] = [None] * n
    shingles: list[bytes | None] = [None] * n
    for i, own in zip(kept, np.split(shared, np.cumsum(sizes[kept])[:-1])):
        if sizes[i] and own.sum() >= _least_overlap(int(sizes[i])):
            lists[i] = _lists(sets[i], own).view(np.int64)
            shingles[i] = sets[i][own].tobytes()
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(n, block.number, np.int64)),
            pa.array(np.arange(n)),
            block.ids,
            pa.array(sizes),
            pa.array(ids),
            pa.array(lists, pa.list_(pa.int64())),
            pa.array(shingles, pa.binary()),
        ],
        ["block", "place", "doc_id", "n_shingles", "set_id", "lists", "shingles"],
    )


def _joined_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking `a` with `b`; in and out, each set has the first one of its component.

    Only the label of a component's first set is lowered, so all others follow it
    and links made earlier hold.
    """
    label = label.copy()
    while True:
        a, b = label[a], label[b]
        apart = a != b
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]


def _linked(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """For each set, the first one of its connected component within a list."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.bincount(shingle) > 1
    column = (np.cumsum(shared) - 1)[shingle]
    owner, column = owner[shared[shingle]], column[shared[shingle]]
    tiles, strips = -(-n // _TILE), -(-int(shared.sum()) // _COLUMNS)
    place = owner // _TILE * strips + column // _COLUMNS
    order = np.argsort(place, kind="stable")
    cuts = np.searchsorted(place[order], np.arange(tiles * strips + 1))

    def tile(i: int, strip: int) -> np.ndarray:
        part = order[cuts[i * strips + strip] : cuts[i * strips + strip + 1]]
        out = np.zeros((min(_TILE, n - i * _TILE), _COLUMNS), np.float32)
        out[owner[part] - i * _TILE, column[part] - strip * _COLUMNS] = 1
        return out

    label = np.arange(n)
    for i in range(tiles):
        at = i * _TILE
        for j in range(i, tiles):
            to = j * _TILE
            if len(np.unique(np.concatenate([label[at : at + _TILE], label[to : to + _TILE]]))) == 1:
                continue  # all linked already
            common = np.zeros((min(_TILE, n - at), min(_TILE, n - to)), np.float32)
            for strip in range(strips):
                left = tile(i, strip)
                common += left @ (left if i == j else tile(j, strip)).T
            union = sizes[at : at + _TILE, None] + sizes[None, to : to + _TILE] - common
            a, b = np.nonzero(100 * common >= PERCENT * union)
            a, b = a + at, b + to
            label = _joined_labels(label, a, b)
    return label


def _link_lists(entries: pa.Table) -> pa.Table:
    """Links between the sets of each list, or each two parts of a long list, in one part of the key space."""
    lists, ids = entries.column("list").to_numpy(), entries.column("set_id").to_numpy()
    order = np.lexsort((ids, lists))
    lists, ids = lists[order], ids[order]
    cuts = np.flatnonzero(np.concatenate([[True], lists[1:] != lists[:-1], [True]]))
    shingles, sizes = entries.column("shingles"), entries.column("n_shingles").to_numpy()
    left, right = [ids[:0]], [ids[:0]]
    for a, b in zip(cuts, cuts[1:]):
        if b - a > 1:
            sets = [np.frombuffer(shingles[int(i)].as_py(), np.uint64) for i in order[a:b]]
            label = _linked(sets, sizes[order[a:b]])
            member = np.flatnonzero(label != np.arange(b - a))
            left.append(ids[a:b][label[member]])
            right.append(ids[a:b][member])
    return pa.table({"a": np.concatenate(left), "b": np.concatenate(right)})


def components(links: DataFrame, folder: str) -> DataFrame:
    """Connected components of links (a, b); rows: node, component (its least node).

    Every node takes the least label among its neighbours and then that label's
    own label, until nothing changes.  Each round is written to `folder`.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = write_table(both, f"{folder}/links")
    labels = write_table(
        both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("component")),
        f"{folder}/labels-0",
    )
    step = 0
    while True:
        step += 1
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("low"))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("before"), F.least("component", "low").alias("low")
        )
        target = labels.select(F.col("node").alias("low"), F.col("component").alias("next"))
        labels = write_table(
            lower.join(target, "low").select("node", F.least("low", "next").alias("component"), "before"),
            f"{folder}/labels-{step}",
        )
        if labels.where(F.col("component") != F.col("before")).isEmpty():
            return labels.select("node", "component")


def _groups(blocks: DataFrame, key: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Sets of all packed documents, and for each set that isn't empty the first document of its group.

    `first` orders documents by id, null ids last, then by their place.
    """
    spark = blocks.sparkSession
    schema = f"block long, place long, doc_id {key}, n_shingles long, set_id long, lists array<long>, shingles binary"
    sets = write_table(solve_blocks(blocks, _sets, {"shingles": is_repeated}, schema, folder), f"{folder}/sets")
    parts = PARTS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = sets.where(F.col("shingles").isNotNull()).dropDuplicates(["set_id"])
    listed = distinct.select("set_id", F.explode("lists").alias("list"))
    # Shingles travel to lists of two or more different sets only.  Lists with the same
    # members find the same links, so one of them is enough.
    members = listed.groupBy("list").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_id")).alias("members"))
    shared = members.where("n > 1").groupBy("n", "members").agg(F.min("list").alias("list")).select("list", "n")
    cuts = F.ceil(F.col("n") / LIST_SETS)
    own = F.pmod(F.xxhash64("set_id"), cuts)
    others = F.when(cuts > 1, F.array_remove(F.sequence(F.lit(0).cast("long"), cuts - 1), own)).otherwise(F.array(own))
    met = listed.join(shared, "list").select("set_id", "list", own.alias("own"), F.explode(others).alias("other"))
    met = met.select("set_id", F.xxhash64("list", F.least("own", "other"), F.greatest("own", "other")).alias("list"))
    entries = distinct.select("set_id", "n_shingles", "shingles").join(met, "set_id")
    links = (
        entries.withColumn("part", F.pmod(F.xxhash64("list"), F.lit(parts)))
        .groupBy("part")
        .applyInArrow(_link_lists, "a long, b long")
    )
    found = components(links, folder)
    document = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "block", "place")
    named = (
        sets.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min(document).alias("least"))
        .join(found, F.col("set_id") == F.col("node"), "left")
        .select("set_id", "least", F.coalesce("component", "set_id").alias("component"))
    )
    firsts = named.groupBy("component").agg(F.min("least").alias("first"))
    return sets, named.join(firsts, "component").select("set_id", "first")


def group_similar(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    A-Z are lowered; words are runs of anything but white space.  A set holds the
    distinct sequences of 5 words, or the whole text if it has fewer words.  Two
    documents are linked if 100 * common >= 80 * all shingles; `component_id` is
    the least doc_id that links reach.  Null texts and texts without words have
    empty sets and are linked with nothing.  Documents with null ids take part,
    but a group is named by another id if it has one.
    """
    folder = run_dir(docs.sparkSession, "set-join")
    key = docs.schema["doc_id"].dataType.simpleString()
    sets, groups = _groups(pack(docs.select("doc_id", "text"), f"{folder}/blocks"), key, folder)
    linked = sets.where("n_shingles > 0").join(groups, "set_id").select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"))
    return linked.unionByName(sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """Rows of `docs`, all columns: one of each group of similar ones, that with the least id.

    Rows are judged one by one, so of repeated rows one stays, and rows that share
    an id but not a text, or have none, don't take each other along.  Rows without
    words always stay.
    """
    folder = run_dir(docs.sparkSession, "set-join")
    blocks = pack(docs, f"{folder}/blocks")
    sets, groups = _groups(blocks, docs.schema["doc_id"].dataType.simpleString(), folder)
    firsts = groups.select("first.block", "first.place").distinct()
    return rows_at(blocks, firsts.unionByName(sets.where("n_shingles = 0").select("block", "place")), docs.schema)
