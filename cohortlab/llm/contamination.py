"""Find benchmark passages in documents with an FM-index of each training shard.

A shard, some megabytes of documents, becomes one sequence of word numbers.  Its
suffixes are sorted, and the words before them (the Burrows-Wheeler transform)
go into a wavelet matrix, which counts a word in any prefix of the transform.
With these counts all benchmark phrases are searched at once, from their last
word to their first.  Every eighth suffix position is kept; an occurrence is
located by stepping back to the nearest one.  The spans found are merged.

Words that no phrase contains end every match, so they all become one separator
and only stretches between separators are indexed.  Documents are read once and
never shuffled; the benchmark is small (its size is checked) and goes along.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.text_arrays import Chunk, ascii_lower, chunks, word_hashes, words

#: Words are runs of letters a-z (A-Z are lowered), digits and bytes beyond ASCII.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
WINDOW = 13
#: A document is contaminated if at least one in so many of its words is hit.
SHARE = 20
MAX_BENCHMARK_BYTES = 64 << 20

_KEPT_EVERY = 8


class Phrases(NamedTuple):
    """Benchmark windows: word numbers, right-aligned (-1 before short ones), and the items they are from."""

    vocabulary: np.ndarray
    symbols: np.ndarray
    window: np.ndarray
    item: np.ndarray
    items: list[str]


class FMIndex:
    """Full-text index of a sequence of symbols; 0 separates stretches, and no match contains it."""

    def __init__(self, sequence: np.ndarray):
        n = len(sequence)
        separators = sequence == 0
        # Separators count as different from each other, so no comparison of suffixes goes beyond one.
        rank = np.where(separators, np.cumsum(separators) - 1, sequence + int(separators.sum()))
        step = 1
        while True:
            following = np.full(n, -1, np.int64)
            following[: n - step] = rank[step:]
            key = rank * (int(rank.max(initial=0)) + 2) + following + 1
            order = np.argsort(key, kind="stable")
            new = np.concatenate([[True], key[order[1:]] != key[order[:-1]]]) if n else np.zeros(0, bool)
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(new) - 1
            if new.all() or step >= n:
                break
            step *= 2
        before = np.where(order > 0, sequence[order - 1], 0) if n else order
        kept = (order % _KEPT_EVERY == 0) | (before == 0)
        self.kept, self.kept_positions = np.concatenate([[0], np.cumsum(kept)]), order[kept]
        self.before = before
        top = int(sequence.max(initial=0)) + 1
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=top))])
        self.levels = []
        for bit in range(max(top.bit_length(), 1) - 1, -1, -1):
            ones = (before >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), n - int(ones.sum())))
            before = before[np.argsort(ones, kind="stable")]

    def count(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before each place."""
        low = np.zeros_like(places)
        for bit, ones, zeros in self.levels:
            is_one = (symbols >> bit) & 1 == 1
            low = np.where(is_one, zeros + ones[low], low - ones[low])
            places = np.where(is_one, zeros + ones[places], places - ones[places])
        return places - low

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each phrase (right-aligned rows, -1 before the first symbol)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.before))
        for column in phrases.T[::-1]:
            symbol = np.minimum(column, len(self.smaller) - 1)
            on = np.flatnonzero((column >= 0) & (low < high))
            known = symbol[on] < len(self.smaller) - 1
            high[on[~known]] = low[on[~known]]
            on = on[known]
            first = self.smaller[symbol[on]]
            low[on], high[on] = first + self.count(symbol[on], low[on]), first + self.count(symbol[on], high[on])
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Position of each suffix, from the kept one that is the nearest before it."""
        out, steps, rest = np.zeros(len(suffixes), np.int64), 0, np.arange(len(suffixes))
        while len(rest):
            at = self.kept[suffixes]
            done = self.kept[suffixes + 1] > at
            out[rest[done]] = self.kept_positions[at[done]] + steps
            rest, suffixes = rest[~done], suffixes[~done]
            symbol = self.before[suffixes]
            suffixes = self.smaller[symbol] + self.count(symbol, suffixes)
            steps += 1
        return out


def collect_phrases(benchmark: DataFrame, window: int = WINDOW) -> Phrases:
    """All windows of the benchmark's items; items without id or words have none."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; search it in parts of {MAX_BENCHMARK_BYTES}")
    found = rows.collect()
    items = sorted({r["item_id"] for r in found})
    number = {item: i for i, item in enumerate(items)}
    rows_, owners = [], []
    hashes = []
    for chunk in chunks(pa.array([r["text"] for r in found], pa.string())):
        chunk = chunk._replace(data=ascii_lower()[chunk.data])
        split = words(chunk, SEPARATORS)
        h = word_hashes(chunk, split)
        hashes.extend((found[chunk.start + i]["item_id"], h[a:b]) for i, (a, b) in enumerate(zip(split.first, split.first[1:])))
    vocabulary = np.unique(np.concatenate([h for _, h in hashes])) if hashes else np.zeros(0, np.uint64)
    for item, h in hashes:
        symbols = np.searchsorted(vocabulary, h) + 1
        for start in range(max(1, len(symbols) - window + 1) if len(symbols) else 0):
            part = symbols[start : start + window]
            rows_.append(np.concatenate([np.full(window - len(part), -1), part]))
            owners.append(number[item])
    if not rows_:
        return Phrases(vocabulary, np.zeros((0, window), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), items)
    distinct, which = np.unique(np.stack(rows_), axis=0, return_inverse=True)
    return Phrases(vocabulary, distinct, which.ravel(), np.array(owners), items)


def _find(chunk: Chunk, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
    """Words, hit words and items found of each row of a chunk."""
    chunk = chunk._replace(data=ascii_lower()[chunk.data])
    found = words(chunk, SEPARATORS)
    rows, n_words = len(chunk.offsets) - 1, np.diff(found.first)
    n_hit, items = np.zeros(rows, np.int64), [[] for _ in range(rows)]
    if not len(phrases.symbols) or not len(found.begin):
        return n_words, n_hit, items
    hashes = word_hashes(chunk, found)
    place = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[place] == hashes
    # One separator stands for each stretch of unknown words and before each row's first word.
    opens = known & np.concatenate([[True], ~known[:-1] | (found.row[1:] != found.row[:-1])])
    kept = np.flatnonzero(known)
    at = np.arange(len(kept)) + np.cumsum(opens[kept])
    sequence = np.zeros(len(kept) + int(opens.sum()) + 1, np.int64)
    sequence[at] = place[kept] + 1
    word = np.zeros(len(sequence), np.int64)
    word[at] = kept
    index = FMIndex(sequence)
    low, high = index.search(phrases.symbols)
    counts = high - low
    which = np.repeat(np.arange(len(low)), counts)
    suffixes = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)
    begin = word[index.locate(suffixes)]
    length = (phrases.symbols >= 0).sum(axis=1)[which]
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, begin, 1)
    np.add.at(edges, begin + length, -1)
    hit = np.cumsum(edges[:-1]) > 0
    n_hit = np.bincount(found.row[hit], minlength=rows)
    pairs = np.unique(np.stack([found.row[begin], which]), axis=1)
    order = np.argsort(phrases.window, kind="stable")
    first = np.searchsorted(phrases.window[order], np.arange(len(phrases.symbols) + 1))
    for row, phrase in pairs.T:
        items[row].extend(phrases.item[order[first[phrase] : first[phrase + 1]]])
    return n_words, n_hit, [[phrases.items[i] for i in sorted(set(x))] for x in items]


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated, items.

    A word is hit if it stands inside an occurrence of 13 consecutive words of an
    item, or of a whole shorter item.  A document is contaminated if one word in
    twenty, and at least one, is hit.  A null text has no words; with an empty
    benchmark nothing is hit.
    """
    phrases = collect_phrases(benchmark)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                n_words, n_hit, items = _find(chunk, phrases)
                digests = [hashlib.sha256(",".join(x).encode()).hexdigest() for x in items]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[chunk.start : chunk.stop],
                        pa.array(n_words, pa.int64()),
                        pa.array(n_hit, pa.int64()),
                        pa.array([len(x) for x in items], pa.int64()),
                        pa.array(digests, pa.string()),
                        pa.array(_contaminated(n_words, n_hit)),
                        pa.array(items, pa.list_(pa.string())),
                    ],
                    ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "items"],
                )

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find,
        f"doc_id {key}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, items array<string>",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of `docs`, all columns, that are not contaminated."""
    phrases = collect_phrases(benchmark)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                n_words, n_hit, _ = _find(chunk, phrases)
                yield batch.slice(chunk.start, chunk.stop - chunk.start).filter(pa.array(~_contaminated(n_words, n_hit)))

    return docs.mapInArrow(keep, docs.schema)


def _contaminated(n_words: np.ndarray, n_hit: np.ndarray) -> np.ndarray:
    return (n_hit > 0) & (SHARE * n_hit >= n_words)
