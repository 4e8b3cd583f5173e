"""Text columns inside Arrow functions: bounded slices, words and token pieces.

Everything here works on one Arrow column at a time. Repeated words are handled
once per slice: a slice becomes numbers that point into its distinct words, and
the costly work (hashing, features, tokenising) is done on the distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES = 8 << 20
SLICE_BYTES = 2 << 20
ENCODE_BYTES = 1 << 20
# What a remembered piece takes in memory besides its characters and ids.
PIECE_BYTES = 230

# Marks that often end a word; many tokenizers never join them to a letter.
END_MARKS = ".,;:!?\""

# White space as byte-level tokenizers see it (Unicode White_Space), for RE2.
SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
# A noncharacter that marks cuts; texts that hold it themselves stay whole.
MARK = "\U0010ffff"


class Parts(NamedTuple):
    """Parts of texts in order: row of each part, its index into ``vocab``."""

    row: np.ndarray
    index: np.ndarray
    vocab: pa.Array


def bound_batches(spark: SparkSession) -> None:
    """Let Spark send texts to Python in batches of about ``BATCH_BYTES``, not only of so many rows."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into runs of rows of about ``max_bytes``; a longer text is its own run.

    Yields the run's first row and its texts; nulls become empty texts. What a run
    needed besides is given back to the system before the next one.
    """
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield start, texts.slice(start, stop - start)
        pa.default_memory_pool().release_unused()
        start = stop


def strings(texts: pa.Array) -> list[str]:
    """The texts as Python strings, several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def _parts(lists: pa.Array) -> Parts:
    row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    coded = lists.flatten().dictionary_encode()
    index = coded.indices.to_numpy(zero_copy_only=False)
    empty = pc.index(coded.dictionary, "").as_py()
    if empty >= 0:
        row, index = row[index != empty], index[index != empty]
    return Parts(row, index, coded.dictionary)


def words(texts: pa.Array) -> Parts:
    """Words between ASCII white space (space, tab to carriage return)."""
    return _parts(pc.ascii_split_whitespace(texts))


def lines(texts: pa.Array) -> Parts:
    """Lines between line feeds, without the empty ones."""
    return _parts(pc.split_pattern(texts, "\n"))


def pieces(texts: pa.Array, before: str = SPACE) -> Parts:
    """Texts cut before white space that follows other characters.

    No pre-token of a byte-level or white-space tokenizer spans such a cut, so the
    tokens of the pieces, in order, are the tokens of the text. ``before`` names the
    white space to cut at.
    """
    marked = pc.replace_substring_regex(texts, f"([^{SPACE}])([{before}])", rf"\1{MARK}\2")
    lists = pc.split_pattern(marked, MARK)
    own = pc.match_substring(texts, MARK)
    if pc.any(own).as_py():
        whole = own.to_pylist()
        lists = pa.array([[t] if w else cut for t, w, cut in
                          zip(texts.to_pylist(), whole, lists.to_pylist())], pa.list_(texts.type))
    return _parts(lists)


def row_sums(row: np.ndarray, values: np.ndarray, rows: int) -> np.ndarray:
    """Sum of ``values`` per row, as whole numbers."""
    return np.bincount(row, weights=values, minlength=rows).astype(np.int64)


class PieceEncoder:
    """Encodes pieces of text, each distinct one once while those known take up to ``remember`` bytes.

    When the new pieces fill half of that, those not met since the last time are forgotten.
    With ``keep_ids`` a piece's value is its ids (little-endian unsigned 32-bit),
    else their number.
    """

    def __init__(self, tokenizer_file: str, keep_ids: bool, remember: int = 64 << 20):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.keep_ids, self.remember, self.known, self.size = keep_ids, remember, {}, 0
        self.earlier = {}
        self.drops_space = not self.tokenizer.encode(" \t\n ", add_special_tokens=False).ids
        self.parts_marks = self._parts_marks()

    def parts(self, texts: pa.Array) -> Parts:
        """Texts cut where no token spans: plain words if white space gives no tokens, else pieces."""
        return words(texts) if self.drops_space else pieces(texts)

    def _parts_marks(self) -> bool:
        """Whether each run of ``END_MARKS`` after a letter is tokenized apart from what stands before it."""
        tokenizer, added = self.tokenizer, self.tokenizer.get_added_tokens_decoder().values()
        if tokenizer.pre_tokenizer is None or any(set(END_MARKS) & set(t.content) for t in added):
            return False
        ids = lambda *words: tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False).ids
        return all(len(tokenizer.pre_tokenizer.pre_tokenize_str(f"{letter}{mark}")) == 2
                   and ids(letter + mark) == ids(letter, mark) for letter in "aé" for mark in END_MARKS)

    def _stems(self, texts: list[str]) -> dict[str, str]:
        """Texts that end in marks after a Latin letter, each with what stands before the marks."""
        marks = tuple(END_MARKS) if self.parts_marks else ()
        cut = {t: t.rstrip(END_MARKS) for t in texts if t.endswith(marks)}
        return {t: stem for t, stem in cut.items() if stem and stem[-1] < "\u0250" and stem[-1].isalpha()}

    def _encode(self, batch: list[str]) -> None:
        # Given as separate words, pieces share one call and are still encoded apart.
        encoding = self.tokenizer.encode(batch, is_pretokenized=True, add_special_tokens=False)
        counts = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        self.size += PIECE_BYTES * len(batch) + sum(map(len, batch)) + 4 * self.keep_ids * int(counts.sum())
        if not self.keep_ids:
            self.known.update(zip(batch, counts.tolist()))
            return
        raw, ends = np.array(encoding.ids, np.uint32).tobytes(), (4 * np.cumsum(counts)).tolist()
        self.known.update(zip(batch, (raw[a:b] for a, b in zip([0, *ends], ends))))

    def values(self, texts: list[str]) -> list:
        """Value of each of the distinct ``texts``; new ones are encoded in batches of about ``ENCODE_BYTES``."""
        if 2 * self.size > self.remember:
            self.earlier = self.known if self.remember else {}
            self.known, self.size = {}, 0
        new = [t for t in texts if t not in self.known]
        # "word," is the tokens of "word" and then those of ",".
        stems = self._stems(new)
        whole = dict.fromkeys(t for t in new if t not in stems)
        whole |= dict.fromkeys(p for t, stem in stems.items() for p in (stem, t[len(stem):]) if p not in self.known)
        again = {t: self.earlier[t] for t in whole if t in self.earlier}
        self.known.update(again)
        self.size += PIECE_BYTES * len(again) + sum(map(len, again))
        batch, size = [], 0
        for text in [t for t in whole if t not in again]:
            batch.append(text)
            size += len(text)
            if size >= ENCODE_BYTES:
                self._encode(batch)
                batch, size = [], 0
        if batch:
            self._encode(batch)
        self.known.update((t, self.known[stem] + self.known[t[len(stem):]]) for t, stem in stems.items())
        self.size += PIECE_BYTES * len(stems) + sum(map(len, stems))
        return list(map(self.known.__getitem__, texts))


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str, keep_ids: bool) -> PieceEncoder:
    return PieceEncoder(tokenizer_file, keep_ids)
