"""Remove word passages that an earlier document, or an earlier place, has already.

A window of 20 words can only repeat if its parts do.  So windows of 5 words are
asked about first, then those of 10 within what is left, then those of 20; each
length is put together from two of half the length.  At 5 and 10 words one
window speaks for all longer ones around it, the one with the least hash, so
that the first questions are about an eighth of all places.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortlab.llm.exchange import Block, is_first, is_repeated, solve
from cohortlab.llm.text_arrays import chunks, joined, mixed, window_hashes, word_hashes, words

SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"
WINDOW = 20


def least_places(values: np.ndarray, size: int) -> np.ndarray:
    """Place of the least of `size` neighbouring values from each place on; the first one of equals."""
    place, reach = np.arange(len(values)), 1
    while reach < size:
        step = min(reach, size - reach)
        left, right = place[: len(place) - step], place[step:]
        place = np.where(values[left] <= values[right], left, right)
        reach += step
    return place


def block_words(block: Block, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of each word of a block."""
    hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for chunk in chunks(block.texts):
        found = words(chunk, SEPARATORS)
        hashes.append(word_hashes(chunk, found, lower))
        rows.append(found.row + chunk.start)
    return np.concatenate(hashes), np.concatenate(rows)


def _repeated(ask, name: str, hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Those of `starts` whose speaker, among the `size` shorter windows from there on, is repeated."""
    speaker = least_places(hashes, size)[starts]
    places = np.unique(speaker)
    # Least hashes are alike in their upper bits; mixed again, they spread over all parts of the key space.
    keys, which, counts = np.unique(mixed(hashes[places]), return_inverse=True, return_counts=True)
    found = ask(name, keys, again=counts > 1)
    return starts[found[which[np.searchsorted(places, speaker)]]] if len(starts) else starts


def earlier_passages(hashes: np.ndarray, rows: np.ndarray, order: np.ndarray, ask) -> np.ndarray:
    """Whether each word is covered by a window that also starts earlier."""
    covered = np.zeros(len(hashes) + 1, np.int64)
    n = len(hashes) - WINDOW + 1
    starts = np.flatnonzero(rows[:n] == rows[WINDOW - 1 :]) if n > 0 else np.zeros(0, np.int64)
    if len(starts):
        five = window_hashes(hashes, 5)
        starts = _repeated(ask, "5 words", five, starts, 16)
        ten = joined(five[:-5], five[5:])
        starts = _repeated(ask, "10 words", ten, starts, 11)
        twenty = joined(ten[starts], ten[starts + 10])
        keys, first, which = np.unique(twenty, return_index=True, return_inverse=True)
        here = ask("20 words", keys, orders=order[rows[starts[first]]])
        earlier = np.ones(len(starts), bool)
        earlier[first[here]] = False
        np.add.at(covered, starts[earlier], 1)
        np.add.at(covered, starts[earlier] + WINDOW, -1)
    return np.cumsum(covered[:-1]) > 0


def _digest(block: Block, ask) -> pa.RecordBatch:
    hashes, rows = block_words(block)
    removed = earlier_passages(hashes, rows, block.order, ask)
    first = np.searchsorted(rows, np.arange(len(block.ids) + 1))
    n_removed = np.diff(np.concatenate([[0], np.cumsum(removed)])[first])
    digests = []
    for row, text in enumerate(pc.fill_null(block.texts, "").cast(pa.large_binary())):
        kept = text.as_py().split()
        if n_removed[row]:
            kept = compress(kept, ~removed[first[row] : first[row + 1]])
        digests.append(hashlib.sha256(b" ".join(kept)).hexdigest())
    return pa.RecordBatch.from_arrays(
        [block.ids, pa.array(np.diff(first)), pa.array(n_removed), pa.array(digests, pa.string())],
        ["doc_id", "n_words", "n_removed", "kept_sha256"],
    )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256.

    Words are runs of anything but white space.  Each word covered by a window of
    20 words whose sequence also starts earlier (smaller doc_id, or earlier in the
    document) goes; windows are judged on the input.  The digest is that of the
    kept words joined by spaces.  Null texts have no words; null ids come first,
    and of documents with equal ids one counts as earlier.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    return solve(
        docs.select("doc_id", "text"),
        _digest,
        {"5 words": is_repeated, "10 words": is_repeated, "20 words": is_first},
        f"doc_id {key}, n_words long, n_removed long, kept_sha256 string",
        "repeated-passages",
    )
