"""Encode texts to byte-pair tokens and back, in time linear in the text.

Merging pairs by rank again and again is slow on long pieces.  Two tokens can
stand side by side in the result exactly when merging their joined bytes gives
them back, so an encoding can be built from left to right: take the longest
token that matches, and go back to shorter ones where it is not compatible with
the token before it.  The result is the one that merging by rank gives.

Longest matches come from the trie of an Aho-Corasick automaton over all tokens;
it works on strings, so bytes are mapped to Latin-1 characters.  Compatibility of token pairs and the tokens of short pieces are
remembered.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: How a text is split before encoding: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_REMEMBERED = 200_000
_SHORT = 64
_NEVER = 1 << 62
_RANKS = 1 << 30  # more than there are


class _Memo(dict):
    """Remembers values of `compute`; when it is full, those not asked for since it was last full go."""

    def __init__(self, compute, keep=lambda key: True):
        super().__init__()
        self.compute, self.keep, self.older = compute, keep, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if self.keep(key):
            if len(self) >= _REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class ByteBPE:
    """Byte-level BPE of a rank file (one base64 token and its rank a line)."""

    def __init__(self, rank_file: bytes, split: str = SPLIT):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.decimals = {rank: str(rank) for rank in self.tokens}
        self.find = regex.compile(split).findall
        self.shorter = {rank: self._shorter(token) for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.reach = max(self.sizes.values())
        self.trie = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.trie.add_word(token.decode("latin-1"), rank)
        self.merged: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int] | None] = {}
        for rank in sorted(self.tokens):
            self._learn_merge(rank)
        self.compatible = _Memo(lambda pair: self._compatible(divmod(pair, _RANKS)))  # one number takes less room than two
        self.pieces = _Memo(self._encode_piece, lambda piece: len(piece) <= _SHORT)

    def _shorter(self, token: bytes) -> int | None:
        """The longest token that `token` begins with, other than itself."""
        return next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)

    def _learn_merge(self, rank: int) -> None:
        """Find the two tokens whose merge makes this one; single bytes have none."""
        self.halves[rank] = None
        left = self.shorter[rank]
        while left is not None:
            right = self.ranks.get(self.tokens[rank][len(self.tokens[left]) :])
            if right is not None and max(left, right) < rank and self._compatible((left, right)):
                self.halves[rank] = left, right
                self.merged[left, right] = rank
                return
            left = self.shorter[left]

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Whether merging by rank leaves the two tokens as they are.

        It undoes the merges on either side of the border, latest first; if two
        tokens that met there would have merged before the one undone, it is not.
        """
        left, right = pair
        before = _NEVER
        while True:
            if self.merged.get((left, right), before) < before:
                return False
            undo_left = self.halves[left] is not None and (left > right or self.halves[right] is None)
            if undo_left:
                before, left = left, self.halves[left][1]
            elif self.halves[right] is not None:
                before, right = right + 1, self.halves[right][0]
            else:
                return True

    def _longest(self, data: str, place: int) -> int | None:
        """The longest token that `data` has at `place`."""
        ahead = data[place : place + self.reach]
        for size in range(self.trie.longest_prefix(ahead), 0, -1):
            rank = self.trie.get(ahead[:size], None)
            if rank is not None:
                return rank
        return None

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode("utf-8", "replace")
        if data in self.ranks:
            return (self.ranks[data],)
        size, sizes, compatible = len(data), self.sizes, self.compatible
        data = data.decode("latin-1")
        dead: set[int] = set()  # places from which the rest can't be encoded
        out: list[int] = []
        place, token = 0, self._longest(data, 0)
        while place < size:
            while token is not None:
                end = place + sizes[token]
                if end not in dead and (not out or compatible[out[-1] * _RANKS + token]):
                    break
                token = self.shorter[token]
            if token is not None:
                out.append(token)
                place, token = end, self._longest(data, end)
            elif out:
                dead.add(place)
                token = out.pop()
                place -= sizes[token]
            else:
                raise ValueError(f"the ranks have no tokens for all bytes of {piece[:40]!r}")
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.pieces.__getitem__, self.find(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def tokenizer(rank_file: bytes) -> ByteBPE:
    """The tokenizer of a rank file's content; each Python worker builds it once."""
    return ByteBPE(rank_file)


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """`docs` with a further column `token_ids`, the ids of its text; of a null text there are none.

    A column of that name that `docs` has already is replaced.
    """
    docs = docs.drop("token_ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(rank_file)
        for batch in _bounded(batches):
            ids = pa.array([bpe.encode(t or "") for t in batch.column("text").to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "token_ids"])

    schema = T.StructType([*docs.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    return docs.mapInArrow(encode, schema)


def encoding_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids_sha256, decoded_sha256.

    The ids are digested as decimal numbers joined by commas; then they are
    decoded, and the resulting bytes digested.  A null text counts as empty.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(rank_file)
        for batch in _bounded(batches):
            rows = []
            for text in batch.column("text").to_pylist():
                ids = bpe.encode(text or "")
                listed = ",".join(map(bpe.decimals.__getitem__, ids)).encode()
                rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
            n, listed, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(listed, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {key}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def _bounded(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
