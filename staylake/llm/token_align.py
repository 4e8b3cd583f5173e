"""Alignment of two tokenizers over the same texts, and how often their tokens meet.

Each text is encoded by a byte-level BPE (A) and a sentencepiece model (B), both with a
space before it. Tokens are intervals of its bytes. Sorted by start, they fall into
groups: a group ends where the next start reaches the largest end so far, which is where
tokens of both sides end. Within a group, tokens whose intervals overlap are linked.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylake import config
from staylake.llm import arrow_text
from staylake.sources import tables

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
PAIRS = T.ArrayType(T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType()),
                                  T.StructField("n", T.LongType())]))
ADDED = [*[T.StructField(c, T.LongType()) for c in COUNTS], T.StructField("groups", T.StringType()),
         T.StructField("slice", T.StringType()), T.StructField("links", T.ArrayType(T.IntegerType())),
         T.StructField("pairs", PAIRS)]


class Links(NamedTuple):
    """Groups and links of two runs of tokens: the group of each token, and the linked tokens."""

    group_a: np.ndarray
    group_b: np.ndarray
    a: np.ndarray
    b: np.ndarray


def linked(ends_a: np.ndarray, ends_b: np.ndarray) -> Links:
    """Coalesce two gapless runs of tokens over the same bytes, given by the ends of their tokens."""
    starts_a, starts_b = (np.append(0, ends)[:-1] for ends in (ends_a, ends_b))
    start, end = np.append(starts_a, starts_b), np.append(ends_a, ends_b)
    order = np.lexsort((end, start))
    reach = np.maximum.accumulate(end[order])
    group = np.zeros(len(order), np.int64)
    group[order[1:]] = np.cumsum(start[order][1:] >= reach[:-1])
    first = np.searchsorted(ends_b, starts_a, "right")
    count = np.searchsorted(starts_b, ends_a, "left") - first
    a, b = _ranges(first, count)
    return Links(group[:len(ends_a)], group[len(ends_a):], a, b)


def _ranges(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers from ``first`` on, ``count`` of them for each item, after the item they belong to."""
    item = np.repeat(np.arange(len(count)), count)
    return item, np.arange(len(item)) + np.repeat(first - (np.cumsum(count) - count), count)


def _joined(strings: pa.Array, counts: np.ndarray, separator: str) -> pa.Array:
    """``counts`` strings at a time in one."""
    ends = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(ends, strings), separator)


def byte_of_character() -> dict[str, int]:
    """Bytes by the character that stands for them in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligned(NamedTuple):
    """Aligned pieces of text. ``keys`` has the links of all pieces in order, as A id * 2**32 + B id."""

    exact: np.ndarray  # whether both sides give the piece back byte by byte
    counts: np.ndarray  # a row per piece: tokens of A, tokens of B, groups, links
    groups: pa.Array
    keys: np.ndarray

    def __add__(self, more: Aligned) -> Aligned:
        return Aligned(np.append(self.exact, more.exact), np.concatenate([self.counts, more.counts]),
                       pa.concat_arrays([self.groups, more.groups]), np.append(self.keys, more.keys))


NOTHING = Aligned(np.empty(0, bool), np.empty((0, len(COUNTS)), np.int64), pa.array([], pa.string()), np.empty(0, np.int64))


class Pair:
    """Both tokenizers, applied to pieces of text that begin with a space.

    Each distinct piece is aligned once while those seen take up to ``remember`` bytes.
    """

    def __init__(self, byte_file: str, piece_file: str, remember: int = 80 << 20):
        import sentencepiece

        self.a = arrow_text.PieceEncoder(byte_file, keep_ids=True, remember=0)
        self.a.tokenizer.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        byte = byte_of_character()
        names = [self.a.tokenizer.id_to_token(i) or "" for i in range(self.a.tokenizer.get_vocab_size())]
        self.bytes_a = [bytes(byte[c] for c in n) if all(c in byte for c in n) else n.encode() for n in names]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(n[3:-1], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode()
                        for i, n in enumerate(names)]
        self.sizes = [np.array([len(x) for x in t], np.int64) for t in (self.bytes_a, self.bytes_b)]
        self.space = self.b.piece_to_id("▁")
        # Texts are cut before spaces unless a token of B could span such a cut.
        self.cuts = not any("▁" in n.lstrip("▁") for n in names)
        self.remember, self.size, self.number, self.known = remember, 0, {}, NOTHING

    def pieces(self, texts: pa.Array) -> arrow_text.Parts:
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
        return arrow_text.pieces(spaced, " ") if self.cuts else \
            arrow_text.Parts(np.arange(len(texts)), np.arange(len(texts)), spaced)

    def lookup(self, pieces: list[str]) -> np.ndarray:
        """Row of ``known`` for each of the distinct ``pieces``."""
        if self.size > self.remember:
            self.size, self.number, self.known = 0, {}, NOTHING
        new = [p for p in pieces if p not in self.number]
        if new:
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            self.known += self.align(new)
            self.size += arrow_text.PIECE_BYTES * len(new) + 2 * sum(map(len, new))
        return np.array([self.number[p] for p in pieces], np.int64)

    def align(self, pieces: list[str]) -> Aligned:
        ids_a = [np.frombuffer(x, np.uint32).tolist() for x in self.a.values(pieces)]
        # The model adds the first space itself, but not to an empty text.
        ids_b = [x if p != " " else [self.space] for p, x in
                 zip(pieces, self.b.encode([p[1:] for p in pieces], num_threads=1))]
        exact = np.array([b"".join([self.bytes_a[i] for i in a]) == (raw := p.encode())
                          and b"".join([self.bytes_b[i] for i in b]) == raw for p, a, b in zip(pieces, ids_a, ids_b)], bool)
        sides, owners, ends = [], [], []
        for ids, size in zip((ids_a, ids_b), self.sizes):
            count = np.array([len(x) if ok else 0 for x, ok in zip(ids, exact)], np.int64)
            sides.append(np.fromiter((i for x, ok in zip(ids, exact) if ok for i in x), np.int64, count.sum()))
            owners.append(np.repeat(np.arange(len(pieces)), count))
            ends.append(np.cumsum(size[sides[-1]]))
        found = linked(*ends)
        per_group = [np.bincount(g) for g in (found.group_a, found.group_b)]
        names = [_joined(pa.array(x).cast(pa.string()), n, ",") for x, n in zip(sides, per_group)]
        of_group, of_link = owners[0][np.cumsum(per_group[0]) - 1], owners[0][found.a]
        counts = np.column_stack([np.bincount(x, minlength=len(pieces)) for x in (*owners, of_group, of_link)])
        return Aligned(exact, counts, _joined(pc.binary_join_element_wise(*names, "|"), counts[:, 2], ";"),
                       sides[0][found.a] << 32 | sides[1][found.b])


@lru_cache(maxsize=1)
def _tokenizers(byte_file: str, piece_file: str) -> Pair:
    return Pair(byte_file, piece_file)


def align(texts: pa.Array, pair: Pair) -> list[pa.Array]:
    """The added columns but ``slice`` for some texts."""
    parts = pair.pieces(texts)
    piece = pair.lookup(parts.vocab.to_pylist())
    known, n = pair.known, len(texts)
    row, at = parts.row, piece[parts.index]
    # A text with a piece that one side does not give back has no tokens.
    whole = np.bincount(row[~known.exact[at]], minlength=n) == 0
    row, at, index = (x[whole[row]] for x in (row, at, parts.index))
    counts = [np.bincount(row, weights=c, minlength=n).astype(np.int64) for c in known.counts[at].T]

    # Links of the distinct pieces, then of each text.
    n_links = known.counts[:, 3]
    of, link = _ranges((np.cumsum(n_links) - n_links)[piece], n_links[piece])
    key, number = np.unique(known.keys[link], return_inverse=True)
    met = np.bincount(number, weights=np.bincount(index, minlength=len(piece))[of], minlength=len(key)).astype(np.int64)
    own = n_links[piece]
    _, link = _ranges((np.cumsum(own) - own)[index], own[index])
    links = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts[3])), pa.int32()), pa.array(number[link], pa.int32()))
    pairs = pa.StructArray.from_arrays([pa.array(key >> 32), pa.array(key & 0xFFFFFFFF), pa.array(met)], names=["a", "b", "n"])
    first = np.full(n + 1, len(key), np.int32)
    first[0] = 0
    return [*map(pa.array, counts), _joined(known.groups.take(pa.array(at)), np.bincount(row, minlength=n), ";"),
            links, pa.ListArray.from_arrays(pa.array(first), pairs)]


def aligned(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """Align the tokens of each text; returns the other columns of ``docs`` and:

    * ``n_a``, ``n_b``, ``n_groups``, ``n_links``;
    * ``groups``: ids of A and B by group, as ``a1,a2|b1;a3|b2,b3``;
    * ``slice``, ``links``, ``pairs``: for :func:`counted`. Texts are read in slices. A
      slice numbers its distinct pairs of linked ids; ``links`` has the number of each
      link, and the first row of a slice lists the ``pairs`` with their links.

    ``byte_file`` (.json) and ``piece_file`` (.model) must lie there on every executor.
    Strings of special tokens are plain text. A null or empty text, or one that the
    tokens of A or B do not give back byte by byte, has no tokens: counts 0, empty groups.
    """
    names = {f.name for f in ADDED} | {text}
    kept = [f for f in docs.schema.fields if f.name not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _tokenizers(byte_file, piece_file)
        for batch in batches:
            for at, part in arrow_text.slices(batch.column(0)):
                own = [c.slice(at, len(part)) for c in batch.columns[1:]]
                *found, links, pairs = align(part, pair)
                name = pa.array([uuid.uuid4().hex] * len(part))
                yield pa.RecordBatch.from_arrays([*own, *found, name, links, pairs],
                                                 names=[f.name for f in (*kept, *ADDED)])

    return docs.select(text, *[f.name for f in kept]).mapInArrow(run, T.StructType([*kept, *ADDED]))


def _scores(names: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Sums over the links of each row of a slice, whose pairs come with their counts."""

    def score(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        pairs = pairs.sort_by([("a", "ascending"), ("b", "ascending")])
        lists = rows["links"].combine_chunks()
        row = np.repeat(np.arange(len(rows)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        link = lists.flatten().to_numpy(zero_copy_only=False)
        sums = []
        for name in ("best", "count"):
            of_pair = pairs[name].to_numpy().astype(np.int64)
            total = np.zeros(len(rows), np.int64)
            np.add.at(total, row, of_pair[link])
            sums.append(pa.array(total))
        return pa.table([*[rows[n] for n in names], *sums], names=[*names, "n_best", "count_sum"])

    return score


def counted(found: DataFrame) -> DataFrame:
    """Add to aligned rows how common their links are in the whole corpus.

    The count of two ids is the number of links between them in all texts. ``n_best``
    counts the links whose count is the highest of their B id, ties included, and
    ``count_sum`` adds up the counts of all links.

    The rows are first written to the shared folder. Each slice then gets the counts of
    its own pairs, so no task ever holds the table of all pairs.
    """
    spark = found.sparkSession
    stored = tables.stage(found, config.new_run_dir(spark, "token_links"))
    met = stored.select(F.col("slice").alias("of"), F.inline("pairs"))
    count = met.groupBy("a", "b").agg(F.sum("n").alias("count"))
    # One row per id of B, so at most its vocabulary.
    top = F.broadcast(count.groupBy("b").agg(F.max("count").alias("top")))
    known = count.join(top, "b").select("a", "b", "count", (F.col("count") == F.col("top")).cast("long").alias("best"))
    pairs = met.join(known, ["a", "b"]).select("of", "a", "b", "count", "best")
    rows = stored.drop("pairs")
    kept = [f for f in rows.schema.fields if f.name not in ("slice", "links", "n_best", "count_sum")]
    schema = T.StructType([*kept, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    return rows.groupBy("slice").cogroup(pairs.groupBy("of")) \
        .applyInArrow(_scores([f.name for f in kept]), schema)
