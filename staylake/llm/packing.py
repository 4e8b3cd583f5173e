"""Packs documents, in the order they are read, into token sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from staylake.llm import arrow_text

# Text packed at a time; the cuts of a longer run leave less padding.
PACKED_BYTES = 8 << 20

SENTENCE_END = (".", "!", "?", "。", "…", '."', '!"', '?"')


def best_cuts(at: np.ndarray, penalty: np.ndarray, width: int) -> list[int]:
    """Positions that cut [at[0], at[-1]] into windows of at most ``width`` at least cost.

    A window costs its padding (``width`` less its length) plus the penalty of the
    place where it ends. ``at`` rises in steps of at most ``width``. The cheapest start
    serves every end in its reach, since later starts cost more; then the cheapest
    one still in reach follows it, the last of equals.
    """
    at, penalty = np.asarray(at), np.asarray(penalty)
    nearest = np.searchsorted(at, at - width)  # first start in reach of each end
    beyond = np.searchsorted(at, at + width, side="right")
    key, back = np.full(len(at), float(at[0])), np.zeros(len(at), np.int64)
    best, j = 0, 1
    while j < len(at):
        stop = int(beyond[best])
        key[j:stop] = key[best] + width + penalty[j:stop]
        back[j:stop] = best
        if stop < len(at):
            best = stop - 1 - int(np.argmin(key[nearest[stop]:stop][::-1]))
        j = stop
    cuts, j = [int(at[-1])], len(at) - 1
    while j:
        j = int(back[j])
        cuts.append(int(at[j]))
    return cuts[::-1]


def last_window(length: int, width: int, penalty: float) -> list[int]:
    """Lengths that the last window is kept as: whole, or as powers of two, which need no padding."""
    bits = [1 << b for b in range(length.bit_length())[::-1] if length >> b & 1]
    return bits if (len(bits) - 1) * penalty < width - length else [length]


class Packer:
    """Token buffer of one task; gives out finished windows and keeps the open rest."""

    def __init__(self, width: int, end_id: int, sentence: float, anywhere: float, stride: int):
        self.width, self.end_id, self.stride = width, end_id, stride
        self.sentence, self.anywhere = sentence, anywhere
        self.ids = np.empty(0, np.uint32)
        self.begin = np.empty(0, np.int64)  # of each document; below 0 if partly given out
        self.end = np.empty(0, np.int64)
        self.keys: pa.Array | None = None
        self.stops = np.empty(0, np.int64)  # sentence ends
        self.sequences = 0

    def add(self, keys: pa.Array, texts: pa.Array, tokenizer_file: str) -> None:
        encoder = arrow_text.encoder(tokenizer_file, True)
        parts = encoder.parts(texts)
        coded = encoder.values(arrow_text.strings(parts.vocab))
        ends = np.zeros(len(parts.vocab), bool)
        for mark in SENTENCE_END:
            ends |= pc.ends_with(parts.vocab, mark).to_numpy(zero_copy_only=False)
        # One more entry of the vocabulary ends each document.
        coded.append(np.uint32(self.end_id).tobytes())
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        flat, first = np.frombuffer(b"".join(coded), np.uint32), np.cumsum(sizes) - sizes
        after = np.searchsorted(parts.row, np.arange(len(texts)), side="right")
        index = np.insert(parts.index.astype(np.int64), after, len(coded) - 1)
        size = sizes[index]
        stop = np.cumsum(size)
        total = int(stop[-1]) if len(stop) else 0
        place = np.repeat(first[index] - (stop - size), size)
        place += np.arange(total)
        ids = flat[place]
        del place
        last = stop[after + np.arange(len(texts))]
        shift = len(self.ids)
        self.ids = np.concatenate([self.ids, ids])
        self.begin = np.concatenate([self.begin, np.concatenate([[0], last[:-1]]) + shift])
        self.end = np.concatenate([self.end, last + shift])
        self.keys = keys if self.keys is None else pa.concat_arrays([self.keys, keys])
        self.stops = np.concatenate([self.stops, stop[np.append(ends, False)[index]] + shift])

    def _places(self) -> tuple[np.ndarray, np.ndarray]:
        """Places where a window may end, and what a cut there costs."""
        kind = np.zeros(len(self.ids) + 1, np.uint8)  # by place: none, anywhere, sentence or document end
        kind[self.stops], kind[self.end], kind[0] = 2, 3, 3
        at = np.flatnonzero(kind)
        extra = (np.diff(at) - 1) // self.stride
        step = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
        kind[np.repeat(at[:-1], extra) + step * self.stride] = 1
        at = np.flatnonzero(kind)
        return at, np.array([0.0, self.anywhere, self.sentence, 0.0])[kind[at]]

    def take(self, final: bool) -> dict | None:
        """Pieces of the windows that later documents cannot change; of all windows if ``final``."""
        if not len(self.ids):
            return None
        cuts = best_cuts(*self._places(), self.width)
        if final:
            left = last_window(cuts[-1] - cuts[-2], self.width, self.anywhere)
            cuts = cuts[:-1] + (cuts[-2] + np.cumsum(left)).tolist()
        else:
            cuts = cuts[:-2]
        if len(cuts) < 2:
            return None
        cuts, done = np.array(cuts), cuts[-1]
        start = np.unique(np.concatenate([np.maximum(self.begin, 0), cuts]))
        start = start[start < done]
        stop = np.append(start[1:], done)
        doc = np.searchsorted(self.begin, start, side="right") - 1
        window = np.searchsorted(cuts, start, side="right") - 1
        raw = self.ids.tobytes()
        out = {
            "key": self.keys.take(pa.array(doc)),
            "start": start - self.begin[doc],
            "ids": [raw[4 * a:4 * b] for a, b in zip(start.tolist(), stop.tolist())],
            "doc_tokens": (self.end - self.begin)[doc],
            "window": window + self.sequences,
            "offset": start - cuts[window],
        }
        self.sequences += len(cuts) - 1
        keep = int(np.searchsorted(self.end, done, side="right"))
        self.ids, self.keys = self.ids[done:], self.keys.slice(keep)
        self.begin, self.end = self.begin[keep:] - done, self.end[keep:] - done
        self.stops = self.stops[self.stops > done] - done
        return out


def pack(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
         width: int = 4096, end_id: int = 2, sentence: float = 8.0, anywhere: float = 128.0,
         stride: int = 64) -> DataFrame:
    """Cut the token stream of ``docs`` into sequences of at most ``width`` tokens.

    Each document is its token ids followed by ``end_id``. Windows end at the end of
    a document (no penalty), of a sentence (``sentence``) or, in longer runs without
    one, every ``stride`` tokens (``anywhere``); the cuts minimise padding plus
    penalties, both counted in tokens. The last window of a task is kept as powers of
    two where that is cheaper than padding it.

    Returns a row per piece: the document's key, ``start`` in the document, ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in
    the sequence. Null and empty texts give a piece with ``end_id`` alone; repeated
    rows are packed once each. Every task packs the rows it reads, so nothing is
    shuffled, and a task that runs again gives the same pieces.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(width, end_id, sentence, anywhere, stride)
        base = TaskContext.get().partitionId() << 40

        def rows(out: dict) -> pa.RecordBatch:
            cols = [out["key"], pa.array(out["start"]), pa.array(out["ids"], pa.binary()),
                    pa.array(out["doc_tokens"]), pa.array(out["window"] + base), pa.array(out["offset"])]
            return pa.RecordBatch.from_arrays(cols, names=names)

        for batch in batches:
            for at, texts in arrow_text.slices(batch.column(1), PACKED_BYTES):
                packer.add(batch.column(0).slice(at, len(texts)), texts, tokenizer_file)
                if out := packer.take(final=False):
                    yield rows(out)
        if out := packer.take(final=True):
            yield rows(out)

    schema = StructType([
        StructField(key, docs.schema[key].dataType), StructField("start", LongType()),
        StructField("ids", BinaryType()), StructField("doc_tokens", LongType()),
        StructField("sequence_id", LongType()), StructField("offset", LongType()),
    ])
    names = schema.names
    return docs.select(key, text).mapInArrow(run, schema)
