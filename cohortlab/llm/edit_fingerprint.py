"""Fingerprints under which texts at a small edit distance look alike.

A random walk reads the text: at every step it emits the character it stands on
and then stays or moves on, as a coin decides that depends only on the step and
the character and is the same for all texts.  After an insertion or deletion two
walks soon fall into step again, so the edit distance of two texts becomes the
number of steps at which their walks emit different characters.

The fingerprint samples these steps.  Steps are dealt into 128 groups; in each
group the step of the lowest priority that the walk reaches is taken, and a byte
made of it and its character.  Texts of different length thus still compare the
same steps, and the share of equal bytes estimates the share of equal steps.

Bands of fingerprint bytes find texts that are alike without comparing all
pairs; whole fingerprints then verify them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.meetings import meetings
from cohortlab.llm.set_join import _joined_labels, components
from cohortlab.sources.files import run_dir, write_table

SAMPLES = 128
BANDS = 16
ALIKE = 0.8
#: Different fingerprints of a band that one task compares with each other or with as many others.
BLOCK_ROWS = 4_096

_STEPS_AT_ONCE = 1 << 14
_CHARS_AT_ONCE = 4_000_000
_FEW = 16


@lru_cache(maxsize=64)
def _coins(part: int) -> tuple[list, list]:
    """Multiplier of each step (its top bit is the coin), and whether the step can be sampled."""
    rng = np.random.default_rng([41, part])
    return (rng.integers(0, 1 << 32, _STEPS_AT_ONCE, dtype=np.uint32) | np.uint32(1)).tolist(), _lowest(part)[1]


@lru_cache(maxsize=64)
def _lowest(part: int) -> tuple[np.ndarray, list]:
    """Lowest priority of each group up to and with this part, and the steps that lowered it."""
    before = _lowest(part - 1)[0] if part else np.full(SAMPLES, 2.0)
    priority = np.random.default_rng([43, part]).random((_STEPS_AT_ONCE // SAMPLES, SAMPLES))
    running = np.minimum.accumulate(np.vstack([before, priority]))
    return running[-1], (running[1:] < running[:-1]).ravel().tolist()


def _walk_on(codes: list[int], step: int, print_: np.ndarray) -> None:
    """The rest of one text's walk in plain numbers, from `step` on; the last code is 0."""
    at, low = 0, (1 << 32) - 1
    multipliers, sampled = _coins(step // _STEPS_AT_ONCE)
    while code := codes[at]:
        here = step % _STEPS_AT_ONCE
        if not here:
            multipliers, sampled = _coins(step // _STEPS_AT_ONCE)
        if sampled[here]:
            mixed = (code + step * 2654435761 & low) * 2246822519 & low
            print_[step % SAMPLES] = (mixed >> 16) % 255 + 1
        at += (code * multipliers[here] & low) >> 31
        step += 1


def fingerprints(texts: list[np.ndarray]) -> np.ndarray:
    """Fingerprint of each text (an array of code points), SAMPLES bytes a row; 0 where nothing was sampled."""
    out = np.zeros((len(texts), SAMPLES), np.uint8)
    flat = np.zeros(sum(map(len, texts)) + len(texts), np.uint32)  # 0 ends a text, and its walk stays there
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])[:-1]
    for text, start in zip(texts, starts):
        flat[start : start + len(text)] = text + np.uint32(1)
    row, at, step = np.arange(len(texts)), starts.copy(), 0
    while True:
        if step % 64 == 0:
            on = flat[at] > 0
            if not on.all():
                row, at = row[on], at[on]
            if len(row) <= _FEW:  # long texts walk on alone, which is faster than in step with few others
                for i, start in zip(row, at):
                    _walk_on(flat[start : starts[i] + len(texts[i]) + 1].tolist(), step, out[i])
                return out
            if step % _STEPS_AT_ONCE == 0:
                multipliers, sampled = _coins(step // _STEPS_AT_ONCE)
        here = step % _STEPS_AT_ONCE
        char = flat[at]
        if sampled[here]:
            on = char > 0
            mixed = (char[on] + np.uint32(step * 2654435761 % (1 << 32))) * np.uint32(2246822519)
            out[row[on], step % SAMPLES] = (mixed >> np.uint32(16)) % np.uint32(255) + np.uint32(1)
        char *= multipliers[here]
        char >>= np.uint32(31)
        at += char
        step += 1


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bytes of fingerprints, row by row, where either has one; 1 if neither has any."""
    there = ((a > 0) | (b > 0)).sum(axis=1)
    return np.where(there > 0, ((a == b) & (a > 0)).sum(axis=1) / np.maximum(there, 1), 1.0)


def _points(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and the fingerprint of its text, as binary.  Null counts as empty."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_points(t) for t in batch.column("text").to_pylist()]
            prints = [p.tobytes() for part in _parts(texts) for p in fingerprints(texts[part])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.binary())], ["doc_id", "fingerprint"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(make, f"doc_id {key}, fingerprint binary")


def _parts(texts: list[np.ndarray]) -> Iterator[slice]:
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= _CHARS_AT_ONCE:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def _link(entries: pa.Table) -> pa.Table:
    """Links between the fingerprints of one band, or of two blocks of a crowded one."""
    entries = entries.sort_by("print")  # so that the same few fingerprints are named first in all bands
    prints = np.frombuffer(b"".join(entries.column("fingerprint").to_pylist()), np.uint8).reshape(-1, SAMPLES)
    ids, label = entries.column("print").to_numpy(), np.arange(len(prints))
    for i in range(len(prints) - 1):
        if (label[i:] == label[i]).all():
            continue  # linked with all that follow
        alike = i + 1 + np.flatnonzero(likeness(prints[i : i + 1], prints[i + 1 :]) >= ALIKE)
        label = _joined_labels(label, np.full(len(alike), i), alike)
    linked = np.flatnonzero(label != np.arange(len(label)))
    return pa.table({"a": ids[label[linked]], "b": ids[linked]})


def _thinned(links: DataFrame) -> DataFrame:
    """Fewer links (a, b) that connect the same: each b is linked with its least a only, and that a with the others.

    A text is linked once in each band, but mostly with the same few others.
    """
    least = F.min("a").over(Window.partitionBy("b"))
    linked = links.distinct().withColumn("least", least)
    to_least = linked.select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b"))
    return to_least.where(F.col("a") != F.col("b")).distinct()


def group_alike(prints: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """`prints` (doc_id, fingerprint, ...) with `like_id`, the least doc_id of the group of texts that are alike.

    Fingerprints with an equal band are compared, and linked if their likeness is ALIKE or more;
    groups are what links connect.  Equal fingerprints are one from the start.  At a likeness of
    exactly ALIKE, a link is found with a probability of 0.95, at 0.9 with one of 0.9999.  Null
    ids name a group only if it has no other.
    """
    folder = run_dir(prints.sparkSession, "alike")
    width = SAMPLES // BANDS
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda b: F.xxhash64(b, F.substring(F.col("fingerprint"), b * width + 1, F.lit(width))),
    )
    key = F.xxhash64("fingerprint")
    different = prints.groupBy(key.alias("print"), "fingerprint").agg(F.min("doc_id").alias("least"))
    different = write_table(different, f"{folder}/different")
    banded = different.select("print", F.explode(bands).alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    entries = banded.join(shared, "band", "left_semi").join(different.select("print", "fingerprint"), "print")
    links = meetings(entries, ["band"], "print", block_rows).groupBy("band", "a", "b").applyInArrow(_link, "a long, b long")
    named = (
        different.join(components(_thinned(links), folder), F.col("print") == F.col("node"), "left")
        .select("print", "least", F.coalesce("component", "print").alias("component"))
    )
    firsts = named.groupBy("component").agg(F.min("least").alias("like_id"))
    found = named.join(firsts, "component").select("print", "like_id")
    return prints.withColumn("print", key).join(found, "print").select(*prints.columns, F.coalesce("like_id", "doc_id").alias("like_id"))


def compare_with_edited(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """How fingerprints react to an edit: each text against an edited copy and against the next document.

    The edited copy has its last quarter replaced by the beginning of the next
    document in order of doc_id (after the last: the first).  Rows: doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next.  Null texts count as empty, null ids come first, and equal ids are
    ordered by their text.

    Documents are dealt into ranges of ids; the first one of each range also goes
    to the range before it, so each task sees every next document it needs.
    """
    spark = docs.sparkSession
    blocks = blocks or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    rows = docs.select("doc_id", place.alias("place"), "text")
    shares = [i / blocks for i in range(blocks)]
    edges = rows.agg(F.percentile_approx("place", shares, 20 * blocks)).first()[0] or [0]
    lowest = rows.agg(F.min("place")).first()[0] or 0
    starts = np.unique(np.array([lowest, *edges], np.int64))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("place").to_numpy(zero_copy_only=False)
            block = np.searchsorted(starts, ids, side="right") - 1
            first = np.flatnonzero(starts[block] == ids)
            take = np.concatenate([np.arange(len(ids)), first])
            block = np.concatenate([block, (block[first] - 1) % len(starts)])
            follows = np.arange(len(take)) >= len(ids)
            picked = batch.take(pa.array(take))
            yield pa.RecordBatch.from_arrays(
                [*picked.columns, pa.array(block), pa.array(follows)], ["doc_id", "place", "text", "block", "follows"]
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    dealt = (
        rows.mapInArrow(deal, f"doc_id {key}, place long, text string, block long, follows boolean")
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "block")
        .sortWithinPartitions("block", "follows", "place", "text")
    )
    return dealt.select("doc_id", "text", "block", "follows").mapInArrow(
        _compare,
        f"doc_id {key}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by block and in order; those that only follow have no result of their own."""
    ids: list = []
    texts: list[np.ndarray] = []  # the documents of `ids` and the one after them
    size, last, kind = 0, None, None

    def result() -> pa.RecordBatch:
        edited = []
        for text, following in zip(texts, texts[1:]):
            cut = len(text) // 4
            edited.append(np.concatenate([text[: len(text) - cut], following[:cut]]))
        prints, changed = fingerprints(texts), fingerprints(edited)
        digests = [hashlib.sha256(e.tobytes().decode("utf-32-le").encode()).hexdigest() for e in edited]
        columns = {
            "doc_id": pa.array(ids, kind),
            "n_chars": pa.array([len(t) for t in texts[:-1]], pa.int64()),
            "edited_sha256": pa.array(digests, pa.string()),
            "fingerprint": pa.array([p.tobytes().hex() for p in prints[:-1]], pa.string()),
            "edited_fingerprint": pa.array([p.tobytes().hex() for p in changed], pa.string()),
            "near_edited": pa.array(likeness(prints[:-1], changed)),
            "near_next": pa.array(likeness(prints[:-1], prints[1:])),
        }
        return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    done = None  # the block whose last document has met its follower
    for batch in batches:
        kind = batch.column("doc_id").type
        for doc, text, block, follows in zip(*(c.to_pylist() for c in batch.columns)):
            if block == done:
                continue
            points = _points(text)
            texts.append(points)
            size += len(points)
            if follows:
                yield result()
                ids, texts, size, done = [], [], 0, block
                continue
            if size >= _CHARS_AT_ONCE and len(texts) > 1:
                yield result()
                ids, texts, size = [], [points], len(points)
            ids.append(doc)
