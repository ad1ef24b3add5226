"""Identify the language of texts with hyperdimensional n-gram profiles.

Every letter has a fixed random vector of +1 and -1.  A trigram's vector binds
those of its three letters: each is rotated by its place, then they are
multiplied.  A text's vector is the sum of its trigram vectors, and a
language's prototype is the sum of the unit vectors of its labelled texts.  A
text gets the language whose prototype has the largest cosine with it.

Prototypes are small (one vector a language), so they go to the tasks with the
function; texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.text_arrays import Chunk, chunks

DIMENSIONS = 1024
#: About so many labelled texts of each language are learnt from, chosen by a hash of their id.
TEXTS_PER_LANGUAGE = 20_000
UNKNOWN = "und"

_CODE_POINTS = 0x110000
_DENSE_CODES = 1 << 22
#: Texts are worked on in smaller chunks than elsewhere: each byte takes about 50 in the arrays below.
_CHUNK_BYTES = 1 << 19
#: Trigrams counted at once, and cells of the table of texts and trigrams.
_TRIGRAMS = 2048
_CELLS = 1 << 21


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Lower-case letter of each code point, 0 for anything but letters."""
    out = np.zeros(_CODE_POINTS, np.int32)
    for c in range(_CODE_POINTS):
        if chr(c).isalpha():
            small = chr(c).lower()
            out[c] = ord(small) if len(small) == 1 else c
    return out


@lru_cache(maxsize=100_000)
def _letter_vector(letter: int) -> np.ndarray:
    return np.random.default_rng([7, letter]).integers(0, 2, DIMENSIONS).astype(np.float32) * 2 - 1


def _distinct(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values below `size`, and for each code its place among them."""
    if size > _DENSE_CODES:
        return np.unique(codes, return_inverse=True)
    present = np.zeros(size, bool)
    present[codes] = True
    return np.flatnonzero(present), (np.cumsum(present, dtype=np.int32) - 1)[codes]


def text_vectors(chunk: Chunk) -> np.ndarray:
    """Unit vector of each text of a chunk; zero for texts without a letter."""
    rows = len(chunk.offsets) - 1
    points = np.frombuffer(chunk.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80)])[chunk.offsets]
    letters = np.zeros(len(points) + 2, np.int32)
    letters[1:-1] = _letters()[points]
    alphabet, letters = _distinct(letters, _CODE_POINTS)  # 0, no letter, is the first
    here = np.flatnonzero(letters[1:-1]) + 1
    row = np.searchsorted(starts, here - 1, side="right") - 1
    before = np.where(here - 1 == starts[row], 0, letters[here - 1])
    after = np.where(here == starts[row + 1], 0, letters[here + 1])
    n = len(alphabet)
    codes, place = _distinct((before.astype(np.int64) * n + letters[here]) * n + after, n**3)
    profile = np.zeros((rows, DIMENSIONS), np.float32)
    vectors = np.stack([_letter_vector(int(a)) for a in alphabet])
    first, second = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
    step = max(1, min(_TRIGRAMS, _CELLS // max(rows, 1)))
    order = np.argsort(place // step, kind="stable") if len(codes) > step else slice(None)
    row, place = row[order], place[order]
    for low in range(0, len(codes), step):
        part = codes[low : low + step]
        own = slice(*np.searchsorted(place // step, [low // step, low // step + 1]))
        counts = np.bincount(row[own] * len(part) + place[own] - low, minlength=rows * len(part))
        bound = first[part // (n * n)] * second[part // n % n] * vectors[part % n]
        profile += counts.reshape(rows, len(part)).astype(np.float32) @ bound
    return profile / np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-9)


def learn_prototypes(
    docs: DataFrame, usable: Column, texts_per_language: int = TEXTS_PER_LANGUAGE
) -> dict[str, np.ndarray]:
    """Prototype of each value of `lang`, from the rows where `usable` holds and `lang` is not null."""
    labelled = docs.where(usable & F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, texts_per_language / n))])
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for chunk in chunks(batch.column("text"), _CHUNK_BYTES):
                vectors = text_vectors(chunk)
                for lang in set(langs[chunk.start : chunk.stop]):
                    own = vectors[langs[chunk.start : chunk.stop] == lang].sum(axis=0, dtype=np.float64)
                    total[lang] = total.get(lang, 0) + own
        if total:
            yield pa.RecordBatch.from_pydict({"lang": list(total), "vector": [v.tolist() for v in total.values()]})

    parts = labelled.where(chosen).select("lang", "text").mapInArrow(sums, "lang string, vector array<double>")
    summed = parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    out = {lang: np.zeros(DIMENSIONS) for lang in counts}
    for r in summed.collect():  # languages x dimensions
        out[r["lang"]][r["pos"]] = r["value"]
    return {lang: v for lang, v in sorted(out.items()) if v.any()}


def _predict(texts: pa.Array, prototypes: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    names = np.array([*prototypes, UNKNOWN], object)
    units = np.stack([v / np.linalg.norm(v) for v in prototypes.values()]).astype(np.float32) if prototypes else None
    best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
    for chunk in chunks(texts, _CHUNK_BYTES):
        vectors = text_vectors(chunk)
        known = vectors.any(axis=1)
        if units is not None and known.any():
            cosines = vectors @ units.T
            best[chunk.start : chunk.stop][known] = cosines.argmax(axis=1)[known]
            score[chunk.start : chunk.stop][known] = np.clip(cosines.max(axis=1), 0, 1)[known]
    return names[best], score


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """One row per document: doc_id, lang_pred, score.

    `score` is the cosine with the chosen prototype, 0 to 1.  A null text, a text
    without a letter, and every text if there are no prototypes, is "und" with
    score 0; of equal cosines the first language by name wins.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, score = _predict(batch.column("text"), prototypes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {key}, lang_pred string, score double")


def keep_identified(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Rows of `docs`, all columns, whose text has a recognisable language."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, _ = _predict(batch.column("text"), prototypes)
            yield batch.filter(pa.array(lang != UNKNOWN))

    return docs.mapInArrow(keep, docs.schema)
