"""Remove long byte strings that stand anywhere else, with suffix arrays.

Every string of 400 bytes has an anchor: of the pieces of 145 bytes in it, the
one with the least hash.  Equal strings have equal anchors, so only the text
around anchors that stand in two places can repeat.  That text is sent to the
part of the key space of its anchor, identical stretches of a block once.

There the suffixes are sorted in two stages.  Only those smaller than the suffix
after them are compared; all others follow from one scan over the buckets of
first bytes, because a suffix stands in its bucket as the one after it stands in
the whole.  Neighbours in the result that begin with the same 400 bytes repeat.

Where thousands of different texts surround one anchor, as at the edges of a
passage that many documents share, no task could sort them all.  Their 400-byte
strings are sent as hashes instead, each to the part of the key space of its own
hash: equal ones still meet, and the rest spreads over all tasks.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlab.llm.exchange import Block, joined_column, seen_again, solve
from cohortlab.llm.repeated_passages import least_places
from cohortlab.llm.text_arrays import chunks, mixed, prefix_hashes, range_hashes

LENGTH = 400
_PIECES = 256
_PIECE = LENGTH - _PIECES + 1
_SORTED_AT_ONCE = 2 << 20
#: One in so many stretches sets a bit of its anchor's sketch; half of the 64 bits stand for some 2800 stretches.
_SKETCHED = 64


def _sketch_bits(whole: np.ndarray) -> np.ndarray:
    """The bit that each stretch sets in the sketch of its anchor, mostly none; equal stretches set the same one."""
    h = mixed(whole)
    bit = np.uint64(1) << (h >> np.uint64(58))
    return np.where(h % np.uint64(_SKETCHED) == 0, bit, np.uint64(0))


def _shared_anchors(sent: pa.Table) -> list[np.ndarray]:
    """Two bits for each anchor: whether it stands in two places, and whether too many different stretches surround it."""
    keys, sketches = joined_column(sent, "keys", np.uint64), joined_column(sent, "orders", np.uint64)
    order = np.argsort(keys, kind="stable")
    new = np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]])
    starts, which = np.flatnonzero(new), np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    crowded = np.bitwise_count(np.bitwise_or.reduceat(sketches[order], starts)) >= 32
    shared = seen_again(sent) | (np.diff(np.append(starts, len(keys))) > 1)[which]
    bits = np.stack([shared, crowded[which]], axis=1).ravel()
    return np.split(bits, 2 * np.cumsum(sent.column("size").to_numpy())[:-1])


def sorted_suffixes(data: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """Places in `data` that begin `length` bytes of one string, ordered by the rest of the string.

    The strings stand one after the other, each at least `length` long.
    """
    ends = offsets[1:] + np.arange(len(offsets) - 1)  # each string gets an end sign, less than any byte
    text = np.zeros(len(data) + len(ends), np.uint8)
    inside = np.ones(len(text), bool)
    inside[ends] = False
    text[inside] = data + 1  # UTF-8 has no byte 255
    n = len(text)
    differs = np.flatnonzero(text[:-1] != text[1:])
    following = np.minimum(np.searchsorted(differs, np.arange(n)), len(differs) - 1)
    smaller = (text[differs[following]] < text[differs[following] + 1]) | ~inside
    # A suffix that is placed by the one after it needs that one, so each string goes on to the next compared one.
    last = ends - length
    compared = np.flatnonzero(smaller)
    stop = compared[np.searchsorted(compared, last)]
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, np.concatenate([[0], ends[:-1] + 1]), 1)
    np.add.at(edges, stop + 1, -1)
    wanted = np.cumsum(edges[:-1]) > 0

    raw = text.tobytes()
    first = np.flatnonzero(wanted & smaller)
    end = ends[np.searchsorted(ends, first)]
    keys = [raw[a:b] for a, b in zip(first.tolist(), end.tolist())]
    first = first[sorted(range(len(keys)), key=keys.__getitem__)]
    del keys
    first = first[np.argsort(text[first], kind="stable")]
    bounds = np.searchsorted(text[first], np.arange(257))

    placed = wanted & ~smaller
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []

    def scan(suffixes: np.ndarray) -> None:
        out.append(suffixes)
        before = suffixes - 1
        before = before[placed[before]]
        byte = text[before]
        order = np.argsort(byte, kind="stable")
        before, byte = before[order], byte[order]
        cuts = np.flatnonzero(np.diff(byte, prepend=-1 if not len(byte) else int(byte[0]) - 1))
        for part, symbol in zip(np.split(before, cuts[1:]), byte[cuts]):
            waiting[symbol].append(part)

    for symbol in range(256):
        while waiting[symbol]:  # a scanned suffix can place another one in its own bucket
            ready = waiting[symbol]
            waiting[symbol] = []
            scan(np.concatenate(ready))
        if bounds[symbol] < bounds[symbol + 1]:
            scan(first[bounds[symbol] : bounds[symbol + 1]])
    order = np.concatenate(out)
    string = np.searchsorted(ends, order)
    return (order - string)[order <= last[string]]


def _repeated_starts(sent: pa.Table) -> list[np.ndarray]:
    """For each stretch of text, which of its places begin 400 bytes that stand elsewhere too.

    An entry without text is a single 400-byte string, and its key the string's hash.
    """
    anchors, lengths = joined_column(sent, "keys", np.uint64), joined_column(sent, "lengths", np.int32).astype(np.int64)
    sizes = sent.column("size").to_numpy()
    totals = np.add.reduceat(lengths, np.cumsum(sizes) - sizes)
    texts = [pa.decompress(x.as_py(), int(n), codec="zstd", asbytes=True) for x, n in zip(sent.column("text"), totals)]
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    whole = np.empty(len(lengths), np.uint64)
    for low, high in _pieces(offsets, np.arange(len(lengths))):
        base = offsets[low]
        prefix = prefix_hashes(data[base : offsets[high]])
        whole[low:high] = range_hashes(prefix, offsets[low:high] - base, offsets[low + 1 : high + 1] - base)
    whole = np.where(lengths > 0, whole, anchors)
    _, one, which, counts = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
    copied = (counts > 1)[which] | np.isin(whole, whole[seen_again(sent)])
    runs = np.maximum(lengths - LENGTH + 1, 1)
    first = np.concatenate([[0], np.cumsum(runs)])
    out = np.repeat(copied, runs)

    # Different stretches around the same anchor can still share a part.
    one = one[lengths[one] > 0]
    one = one[np.argsort(anchors[one], kind="stable")]
    group = anchors[one]
    alone = np.ones(len(one), bool)
    same = group[1:] == group[:-1]
    alone[1:] &= ~same
    alone[:-1] &= ~same
    one, group = one[~alone], group[~alone]
    ends = np.concatenate([[0], np.cumsum(lengths[one])])
    for low, high in _pieces(ends, np.searchsorted(group, group)):
        own = one[low:high]
        part = np.concatenate([data[offsets[i] : offsets[i + 1]] for i in own])
        cuts = ends[low : high + 1] - ends[low]
        order = sorted_suffixes(part, cuts, LENGTH)
        prefix = prefix_hashes(part)
        begins = range_hashes(prefix, order, order + LENGTH)
        shared = begins[1:] == begins[:-1]
        repeated = np.zeros(len(part), bool)
        repeated[order[1:][shared]] = True
        repeated[order[:-1][shared]] = True
        for i, start in zip(own, cuts):
            out[first[i] : first[i + 1]] |= repeated[start : start + runs[i]]
    return np.split(out, first[np.cumsum(sizes)[:-1]])


def _pieces(offsets: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
    """Cut strings into pieces of some megabytes; `first` gives the first string of each one's group, which stays whole."""
    cuts, n = [0], len(first)
    while cuts[-1] < n:
        stop = int(np.searchsorted(offsets, offsets[cuts[-1]] + _SORTED_AT_ONCE))
        if stop >= n:
            stop = n
        elif first[stop] > cuts[-1]:
            stop = int(first[stop])
        else:
            stop = int(np.searchsorted(first, first[stop], side="right"))
        cuts.append(stop)
    return list(zip(cuts, cuts[1:]))


def _stretches(block: Block) -> tuple[np.ndarray, ...]:
    """Anchor, first place and number of places of each run of 400-byte strings with one anchor; places in the block."""
    found, base = [], 0
    for chunk in chunks(block.texts):
        size = len(chunk.data)
        n = size - LENGTH + 1
        if n > 0:
            prefix = prefix_hashes(chunk.data)
            places = np.arange(size - _PIECE + 1)
            pieces = range_hashes(prefix, places, places + _PIECE)
            anchor = least_places((pieces >> np.uint64(32)).astype(np.uint32), _PIECES)
            row_end = np.repeat(chunk.offsets[1:], np.diff(chunk.offsets))
            starts = np.flatnonzero(places[:n] + LENGTH <= row_end[:n])
            if len(starts):
                anchor = anchor[starts]
                new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)]))
                runs = np.diff(np.append(new, len(starts)))
                begin = starts[new]
                found.append((mixed(pieces[anchor[new]]), anchor[new] + base, begin + base, runs, range_hashes(prefix, begin, begin + runs + LENGTH - 1)))
        base += size
    if not found:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int64, np.uint64))
    return tuple(np.concatenate(x) for x in zip(*found))


def _steps(runs: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... for each run."""
    return np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)


def _string_hashes(data: np.ndarray, begin: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Hash of each 400-byte string of the stretches."""
    out = [np.zeros(0, np.uint64)]
    offsets = np.concatenate([[0], np.cumsum(runs + LENGTH - 1)])
    for low, high in _pieces(offsets, np.arange(len(runs))) if len(runs) else []:
        own = runs[low:high]
        prefix = prefix_hashes(np.concatenate([data[a : a + n + LENGTH - 1] for a, n in zip(begin[low:high], own)]))
        starts = np.repeat(offsets[low:high] - offsets[low], own) + _steps(own)
        out.append(mixed(range_hashes(prefix, starts, starts + LENGTH)))
    return np.concatenate(out)


def repeated_bytes(block: Block, data: np.ndarray, ask) -> np.ndarray:
    """Whether each byte of the block is covered by a 400-byte string that stands elsewhere too."""
    anchors, places, begin, runs, whole = _stretches(block)
    keys, which = np.unique(anchors, return_inverse=True)
    distinct = np.unique(np.stack([which, places]), axis=1)[0] if len(keys) else which
    sketches, bits = np.zeros(len(keys), np.uint64), _sketch_bits(whole)
    np.bitwise_or.at(sketches, which[bits > 0], bits[bits > 0])
    again = np.bincount(distinct, minlength=len(keys)) > 1
    shared, crowded = ask("anchors", keys, sizes=np.full(len(keys), 2), again=again, orders=sketches).reshape(-1, 2).T
    own = np.flatnonzero(shared[which])
    anchors, begin, runs, whole, crowded = anchors[own], begin[own], runs[own], whole[own], crowded[which[own]]
    _, one, which, counts = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
    order = np.lexsort((anchors[one], crowded[one]))
    one, counts = one[order], counts[order]
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))

    # Stretches are sent as text, those around crowded anchors as the hashes of their strings.
    n = int(np.count_nonzero(~crowded[one]))
    sent, split = one[:n], one[n:]
    strings, string = np.unique(_string_hashes(data, begin[split], runs[split]), return_inverse=True)
    copies = np.bincount(string, np.repeat(counts[n:], runs[split]), minlength=len(strings))
    keys = np.concatenate([anchors[sent], strings])
    sizes = np.concatenate([runs[sent], np.ones(len(strings), np.int64)])
    lengths = np.concatenate([runs[sent] + LENGTH - 1, np.zeros(len(strings), np.int64)])
    again = np.concatenate([counts[:n], copies]) > 1
    order = np.argsort(keys, kind="stable")
    offsets = np.concatenate([[0], np.cumsum(lengths[order])])
    text = np.concatenate([data[:0], *(data[a : a + m] for a, m in zip(begin[sent], lengths))])
    bits = ask("stretches", keys[order], sizes=sizes[order], text=(offsets, text), again=again[order])
    at = np.empty(len(keys), np.int64)
    at[order] = np.cumsum(sizes[order]) - sizes[order]
    bits = bits[np.concatenate([np.repeat(at[:n], runs[sent]) + _steps(runs[sent]), at[n:][string]])]
    first = np.concatenate([[0], np.cumsum(runs[one])])
    edges = np.zeros(len(data) + 1, np.int64)
    for place, stretch in zip(begin, back[which]):
        starts = place + np.flatnonzero(bits[first[stretch] : first[stretch + 1]])
        edges[starts] += 1
        edges[starts + LENGTH] -= 1
    return np.cumsum(edges[:-1]) > 0


def _digest(block: Block, ask) -> pa.RecordBatch:
    parts = list(chunks(block.texts))
    data = np.concatenate([c.data for c in parts])
    lengths = np.concatenate([np.diff(c.offsets) for c in parts])
    removed = repeated_bytes(block, data, ask)
    rows = []
    for end, n in zip(np.cumsum(lengths), lengths):
        text, gone = data[end - n : end], removed[end - n : end]
        spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(n > 0 and gone[0])
        rows.append((int(np.count_nonzero(gone)), spans, hashlib.sha256(text[~gone] if spans else text).hexdigest()))
    n_removed, n_spans, digests = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [block.ids, pa.array(lengths, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(digests)],
        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    )


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    Every byte covered by a 400-byte string that also starts anywhere else, in
    the same document or another, goes; all copies go, overlapping ones too, and
    strings are judged on the input.  `n_spans` counts the maximal removed runs;
    the digest is that of the remaining bytes.  Null texts count as empty;
    repeated rows are documents of their own and remove each other.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    return solve(
        docs.select("doc_id", "text"),
        _digest,
        {"anchors": _shared_anchors, "stretches": _repeated_starts},
        f"doc_id {key}, n_bytes long, n_removed long, n_spans long, kept_sha256 string",
        "repeated-bytes",
    )
