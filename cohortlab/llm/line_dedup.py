"""Remove lines that an earlier line repeats, exactly or but for one word or character.

Boilerplate lines often differ in a date, a name or a number.  Two lines are
near if they become equal when at most one word is deleted from each.  So each
line lists itself and its variants with one word left out; lines with a variant
in common are near, and the earliest one stays.  Joining equal variants finds
all such pairs without comparing lines.

In a line of a few words, one word can be all that it says.  Such lines are near
if they become equal when at most one character is deleted from each.

Lines repeated exactly are settled first, and variants are then asked for twice:
once whether anyone else has them at all, with short keys, and only for the few
that remain, who has them first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.exchange import Block, is_first, is_repeated, solve
from cohortlab.llm.repeated_passages import SEPARATORS
from cohortlab.llm.text_arrays import chunks, mixed, position_weights, word_hashes, words

#: Shorter lines may differ in a character instead of a word.
NEAR_FROM_WORDS = 10
#: In still shorter ones, like "{" and "}" or numbers, a character is more than a tenth of the line.
NEAR_FROM_CHARACTERS = 10


class _Lines:
    """Hashes of lines, and of lines without one of their words (or characters, if given those).

    A line's hash weighs each word by its place, so leaving one out moves the
    words after it by one place.
    """

    def __init__(self, words: np.ndarray, first: np.ndarray):
        self.words, self.first = words, first
        self.weight, self.inverse = position_weights(len(words) + 1)
        self.one_back = position_weights(2)[1][1]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * self.weight[:-1])])

    def whole(self) -> np.ndarray:
        begin, end = self.first[:-1], self.first[1:]
        return mixed((self.sums[end] - self.sums[begin]) * self.inverse[begin])

    def without_one(self, line: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Hash of each of `line` without `word`."""
        begin, end, sums = self.first[line], self.first[line + 1], self.sums
        rest = sums[word] - sums[begin] + (sums[end] - sums[word + 1]) * self.one_back
        return mixed(rest * self.inverse[begin])

    def variants(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the wanted lines and of all that is left without one word, each once a line; and their lines."""
        own, sizes = np.flatnonzero(wanted), np.diff(self.first)
        word, line = np.flatnonzero(np.repeat(wanted, sizes)), np.repeat(own, sizes[own])
        new = (word == self.first[line]) | (self.words[word] != self.words[word - 1])
        word, line = word[new], line[new]
        return np.concatenate([self.whole()[own], self.without_one(line, word)]), np.concatenate([own, line])


def _characters(data: np.ndarray, begin: np.ndarray, end: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the characters of lines with few words, one space between words, and their number in each line."""
    sizes = np.diff(first)
    short = sizes < NEAR_FROM_WORDS
    word = np.flatnonzero(np.repeat(short, sizes))
    last = np.zeros(len(begin), bool)
    last[first[1:] - 1] = True
    lengths = end[word] - begin[word] + ~last[word]
    stop = np.cumsum(lengths)
    text = data[np.repeat(begin[word] - stop + lengths, lengths) + np.arange(lengths.sum())]
    text[stop[~last[word]] - 1] = 32
    starts = np.concatenate([[0], np.cumsum(text & 0xC0 != 0x80)])  # UTF-8 continues a character with 10xxxxxx
    counts = np.zeros(len(sizes), np.int64)
    counts[short] = np.diff(starts[np.concatenate([[0], stop[last[word]]])])
    codes = np.frombuffer(text.tobytes().decode().encode("utf-32-le"), np.uint32)
    return mixed((codes.astype(np.uint64) + np.uint64(1)) << np.uint64(32)), counts


def _first_of(ask, name: str, keys: np.ndarray, line: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether each key's line is the first one anywhere that has the key."""
    distinct, first, which = np.unique(keys, return_index=True, return_inverse=True)
    here = ask(name, distinct, orders=order[line[first]])
    return here[which] & (line == line[first][which]) if len(keys) else np.zeros(0, bool)


def repeated_lines(lines: _Lines, characters: _Lines, order: np.ndarray, ask) -> tuple[np.ndarray, np.ndarray]:
    """Lines that an earlier one repeats exactly, and lines that are near an earlier one.

    `characters`: the same lines, those of few words by their characters and the
    others empty; `order`: document of each line, as a number.
    """
    n = len(order)
    exact = ~_first_of(ask, "lines", lines.whole(), np.arange(n), order)
    by_word = lines.variants(~exact & (np.diff(lines.first) >= NEAR_FROM_WORDS))
    by_character = characters.variants(~exact & (np.diff(characters.first) >= NEAR_FROM_CHARACTERS))
    keys, line = (np.concatenate(x) for x in zip(by_word, by_character))
    distinct, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    shared = ask("variants", distinct, again=counts > 1)
    kept = shared[which] if len(keys) else np.zeros(0, bool)
    by = np.argsort(line[kept], kind="stable")  # so that the first place of a key is in its first line
    keys, line = keys[kept][by], line[kept][by]
    near = np.zeros(n, bool)
    near[line[~_first_of(ask, "near lines", keys, line, order)]] = True
    return exact, near


def _clean(block: Block, ask) -> pa.RecordBatch:
    hashes, line_begin, line_end, line_row, first = [np.zeros(0, np.uint64)], [], [], [], [np.zeros(1, np.int64)]
    characters, n_characters = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    n_words = base = 0
    data = []
    for chunk in chunks(block.texts):
        lines, found = words(chunk, b"\n"), words(chunk, SEPARATORS)
        start = np.searchsorted(found.begin, np.append(lines.begin, len(chunk.data)))
        filled = np.flatnonzero(np.diff(start))  # lines of nothing but white space always stay
        hashes.append(word_hashes(chunk, found))
        first.append(start[1:][filled] + n_words)
        line_begin.append(lines.begin[filled] + base)
        line_end.append(lines.end[filled] + base)
        line_row.append(lines.row[filled] + chunk.start)
        letters, counts = _characters(chunk.data, found.begin, found.end, np.append(start[:-1][filled], start[-1]))
        characters.append(letters)
        n_characters.append(counts)
        data.append(chunk.data)
        n_words, base = n_words + len(found.begin), base + len(chunk.data)
    begin, end, row = (np.concatenate(x) for x in (line_begin, line_end, line_row))
    by_words = _Lines(np.concatenate(hashes), np.concatenate(first))
    by_characters = _Lines(np.concatenate(characters), np.cumsum(np.concatenate(n_characters)))
    exact, near = repeated_lines(by_words, by_characters, block.order[row], ask)
    whole = np.concatenate(data).tobytes()
    texts = block.texts.to_pylist()
    offset = np.cumsum([0, *(len(t.encode()) if t else 0 for t in texts)])
    gone = exact | near
    for i in np.unique(row[gone]):
        low, high = np.searchsorted(row, [i, i + 1])
        own = low + np.flatnonzero(gone[low:high])
        kept, at = [], int(offset[i])
        for a, b in zip(begin[own], end[own]):
            kept.append(whole[at:a])
            at = min(int(b) + 1, int(offset[i + 1]))  # the line break goes with its line
        kept.append(whole[at : offset[i + 1]])
        texts[i] = b"".join(kept).decode()
    n = len(texts)
    counts = [np.bincount(row, x, minlength=n).astype(np.int64) for x in (np.ones(len(row)), exact, near)]
    rows = block.rows.set_column(block.rows.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
    names = [*rows.schema.names, "n_lines", "n_repeated", "n_near"]
    columns = [c.combine_chunks() for c in rows.columns]
    return pa.RecordBatch.from_arrays([*columns, *(pa.array(c) for c in counts)], names)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """`docs` with repeated lines cut out of `text`, and n_lines, n_repeated, n_near.

    Lines are compared by their words; those without any always stay.  A line goes
    if an earlier one (smaller doc_id, or earlier in the document) has the same
    words, or if at most one word deleted from each makes them equal.  For lines of
    fewer than 10 words it is one character instead, from 10 characters on, with
    one space between words.
    Lines are judged on the input.  The counts cover lines with words, those
    removed as exact repeats and those removed as near ones.  Null texts stay
    null; null ids come first.  Columns of `docs` with the names of the counts
    are replaced.
    """
    docs = docs.drop("n_lines", "n_repeated", "n_near")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return solve(
        docs,
        _clean,
        {"lines": is_first, "variants": is_repeated, "near lines": is_first},
        f"{fields}, n_lines long, n_repeated long, n_near long",
        "repeated-lines",
    )


def keep_new_lines(docs: DataFrame) -> DataFrame:
    """`docs` without repeated lines, with its own columns only.

    Documents of which no word remains go, null texts among them; `n_chars` follows the text.
    """
    own = {name: f"own {name}" for name in ("n_lines", "n_repeated", "n_near") if name in docs.columns}
    left = remove_repeated_lines(docs.withColumnsRenamed(own)).where(F.col("n_lines") > F.col("n_repeated") + F.col("n_near"))
    left = left.drop("n_lines", "n_repeated", "n_near").withColumnsRenamed({new: name for name, new in own.items()})
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)
