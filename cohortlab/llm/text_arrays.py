"""Texts as numpy arrays: bytes, words and word-window hashes of many documents at once.

The operators of this package run inside `mapInArrow` tasks.  They take the
string column of an Arrow batch as one byte array with document offsets and
work on all its documents with a few numpy calls, never word by word.  Batches
are cut into chunks of a bounded number of bytes first, so memory per task
does not depend on how many rows Spark puts into a batch; only a single
document longer than a chunk makes its chunk longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


class Chunk(NamedTuple):
    """Rows `start` to `stop` of a batch: UTF-8 bytes of their texts, one after the other."""

    start: int
    stop: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a chunk: byte range and row (within the chunk) of each, and each row's first word."""

    begin: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string or binary array into chunks of about `chunk_bytes`; null counts as empty."""
    if not len(texts):
        return
    kind = pa.large_binary()
    flat = pc.fill_null(texts.cast(kind), pa.scalar(b"", kind))
    _, offset_buffer, data_buffer = flat.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[flat.offset : flat.offset + len(flat) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(flat):
        stop = int(np.searchsorted(offsets, offsets[start] + chunk_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), len(flat))
        own = offsets[start : stop + 1]
        yield Chunk(start, stop, data[own[0] : own[-1]], own - own[0])
        start = stop


#: Powers of the base and of its inverse, as many as were needed so far; workers live long, so each stands here once.
_powers: dict[bool, np.ndarray] = {}


def _powers_to(size: int, inverse: bool) -> np.ndarray:
    if inverse not in _powers or len(_powers[inverse]) < size:
        out = np.full(1 << max(size, CHUNK_BYTES).bit_length(), _BASE_INVERSE if inverse else _BASE, np.uint64)
        out[0] = 1
        _powers[inverse] = np.multiply.accumulate(out, out=out)
    return _powers[inverse][:size]


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def position_weights(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Weight of each place of a sequence in its hash, and the inverse weights."""
    return _powers_to(size, False), _powers_to(size, True)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit hashes over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h *= _STEP
    h ^= h >> np.uint64(29)
    return h


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which `range_hashes` gets the hash of any byte range."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_codes()[data] * _powers_to(len(data), False), out=out[1:])
    return out


def range_hashes(prefix: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range; it depends on the bytes alone, not on where they stand."""
    return mixed((prefix[end] - prefix[begin]) * _powers_to(len(prefix), True)[begin] + (end - begin).astype(np.uint64))


@lru_cache(maxsize=8)
def word_table(separators: bytes) -> np.ndarray:
    """Lookup of 256 booleans: True for bytes that belong to words."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


@lru_cache(maxsize=1)
def ascii_lower() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def words(chunk: Chunk, separators: bytes) -> Words:
    """Maximal runs of bytes that are not separators; none crosses documents."""
    data, offsets = chunk.data, chunk.offsets
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_table(separators)[data]
    begins = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a word that runs to its document's end meets the next one's
    begins[cuts] = True
    ends[cuts] = True
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends)
    first = np.searchsorted(begin, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(begin, end, row, first)


def word_hashes(chunk: Chunk, found: Words, lower: bool = False) -> np.ndarray:
    data = ascii_lower()[chunk.data] if lower else chunk.data
    return range_hashes(prefix_hashes(data), found.begin, found.end)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring sequences from the hashes of each."""
    return mixed(left * _BASE + right)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` items from each position on; the last size - 1 positions have none.

    Windows are put together from halves, so a window costs log2(size) steps.
    Callers leave out the windows that cross documents.
    """
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    if size == 1:
        return hashes
    half = size // 2
    part = window_hashes(hashes, half)
    n = len(hashes) - size + 1
    if size % 2 == 0:
        return joined(part[:n], part[half : half + n])
    return joined(joined(part[:n], part[half : half + n]), hashes[size - 1 :])
